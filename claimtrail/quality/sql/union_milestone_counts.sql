SELECT category, year(claim.svc_dt)::INT AS first_rx_year, claim.lifecycle_status AS first_rx_lifecycle_status,
       count(*) AS count_nbrxs
FROM (
    SELECT unnest(['1-FIRST RX', '2-FIRST APPR', '3-FIRST FILL']) AS category, unnest([rx, appr, fill]) AS claim
    FROM {{journeys}}
)
GROUP BY ALL

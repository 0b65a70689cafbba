SELECT *,
       (SELECT min(svc_dt)::TIMESTAMP FROM rx_claims) AS min_fact_date,
       (SELECT max(svc_dt)::TIMESTAMP FROM rx_claims) AS max_fact_date
FROM {{first_attempt}}

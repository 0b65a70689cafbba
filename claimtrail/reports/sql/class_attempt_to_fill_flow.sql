WITH firsts AS (
    SELECT first(c ORDER BY seq, product_group) AS rx,
           first(c ORDER BY seq, product_group) FILTER (claim_typ = 'PD') AS fill
    FROM {{basket_claims}} c
    GROUP BY patient_id
),
flows AS (
    SELECT rx.product_group AS rx_group, rx.claim_typ AS rx_status, fill.product_group AS fill_group,
           count(*) AS patients, avg(fill.svc_dt - rx.svc_dt) AS mean_days_to_fill
    FROM firsts
    GROUP BY ALL
)
SELECT rx_group, rx_status, fill_group, patients,
       patients / sum(patients) OVER (PARTITION BY rx_group, rx_status) AS share, mean_days_to_fill
FROM flows

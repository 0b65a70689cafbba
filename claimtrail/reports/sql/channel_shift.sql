SELECT product_group, rx.chnl_cd AS rx_chnl_cd, fill.chnl_cd AS fill_chnl_cd, count(*) AS journeys,
       count(*) FILTER (rx.pharmacy_id <> fill.pharmacy_id) AS changed_pharmacy,
       avg(fill.svc_dt - rx.svc_dt) AS mean_days_to_fill
FROM {{journeys}}
WHERE fill.seq IS NOT NULL
GROUP BY ALL

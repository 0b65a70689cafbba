SELECT product_group, rx.rej_code AS rej_code, count(*) AS rejected,
       count(*) FILTER (rx.rej_code IS DISTINCT FROM rx.reject_cd) AS recoded,
       count(fill.seq) AS filled, count(*) FILTER (fill.svc_dt = rx.svc_dt) AS filled_same_day,
       avg(fill.svc_dt - rx.svc_dt) AS mean_days_to_fill
FROM {{journeys}}
WHERE rx.claim_typ = 'RJ'
GROUP BY ALL

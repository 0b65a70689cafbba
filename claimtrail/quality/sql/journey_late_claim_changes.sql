SELECT patient_id, product_group, milestone,
       min(loaded_ts) AS reported_ts, first(svc_dt ORDER BY loaded_ts, svc_dt) AS reported_date,
       first(loaded_ts ORDER BY svc_dt, loaded_ts) AS settled_ts, min(svc_dt) AS final_date,
       (reported_date - final_date)::INT AS days_moved
FROM (SELECT *, unnest(['rx', 'appr', 'fill'][:status_rank]) AS milestone FROM {{basket_claims}})
GROUP BY patient_id, product_group, milestone
HAVING final_date < reported_date

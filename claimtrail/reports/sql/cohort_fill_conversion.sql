SELECT product_group, date_trunc('month', rx.svc_dt)::DATE AS cohort_month, horizon_days, count(*) AS attempts,
       count(*) FILTER (rx.svc_dt + horizon_days <= data_end) AS matured,
       count(*) FILTER (rx.svc_dt + horizon_days BETWEEN fill.svc_dt AND data_end) AS filled,
       filled / nullif(matured, 0) AS fill_rate
FROM (
    SELECT *, unnest([0, 7, 30, 90]) AS horizon_days, (SELECT max(svc_dt) FROM rx_claims) AS data_end
    FROM {{journeys}}
)
GROUP BY 1, 2, 3

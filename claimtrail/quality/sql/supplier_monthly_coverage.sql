WITH dated AS (SELECT DISTINCT * FROM rx_claims LEFT JOIN data_grades USING (data_grade) WHERE svc_dt IS NOT NULL),
grid AS (
    SELECT supplier_id, unnest((
        SELECT generate_series(date_trunc('month', min(svc_dt)), max(svc_dt), INTERVAL 1 MONTH) FROM dated
    ))::DATE AS month_start
    FROM (SELECT DISTINCT supplier_id FROM dated)
),
months AS (
    SELECT grid.*, count(svc_dt) AS claims, count(DISTINCT patient_id) AS patients,
           count(*) FILTER (lifecycle_status = 'FULL') AS full_lifecycle,
           count(*) FILTER (loaded_ts::DATE - svc_dt > 30) AS late_claims
    FROM grid LEFT JOIN dated
      ON dated.supplier_id IS NOT DISTINCT FROM grid.supplier_id AND date_trunc('month', svc_dt) = month_start
    GROUP BY ALL
)
SELECT *, claims / nullif(lag(claims) OVER (PARTITION BY supplier_id ORDER BY month_start), 0) - 1 AS change_rate
FROM months

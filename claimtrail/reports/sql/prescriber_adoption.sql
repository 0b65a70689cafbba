WITH credited AS (
    SELECT product_group, date_trunc('month', rx.svc_dt)::DATE AS month_start, rx.provider_id AS provider_id
    FROM {{journeys}}
    WHERE rx.provider_id IS NOT NULL
),
months AS (
    SELECT product_group, month_start, count(*) AS attempts, count(DISTINCT provider_id) AS writers
    FROM credited
    GROUP BY ALL
)
SELECT m.*,
       count(DISTINCT provider_id) - count(DISTINCT provider_id) FILTER (c.month_start < m.month_start) AS new_writers,
       count(DISTINCT provider_id) AS total_writers
FROM months m JOIN credited c ON c.product_group = m.product_group AND c.month_start <= m.month_start
GROUP BY ALL

WITH durations AS (
    SELECT product_group, fill.seq IS NOT NULL AS is_filled,
           (coalesce(fill.svc_dt, (SELECT max(svc_dt) FROM rx_claims)) - rx.svc_dt)::INT AS day_no
    FROM {{journeys}}
),
steps AS (
    SELECT product_group, day_no,
           (SELECT count(*) FROM durations WHERE product_group = own.product_group AND day_no >= own.day_no) AS at_risk,
           count(*) FILTER (is_filled) AS filled, count(*) FILTER (NOT is_filled) AS censored
    FROM durations own
    GROUP BY product_group, day_no
)
SELECT *, product(1 - filled / at_risk) OVER (PARTITION BY product_group ORDER BY day_no) AS unfilled_share
FROM steps

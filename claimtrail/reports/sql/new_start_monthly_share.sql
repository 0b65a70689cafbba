WITH months AS (
    SELECT product_group, date_trunc('month', day)::DATE AS month_start, count(*) FILTER (stage = 1) AS attempts,
           count(*) FILTER (stage = 2) AS approvals, count(*) FILTER (stage = 3) AS fills
    FROM (
        SELECT product_group, unnest([1, 2, 3]) AS stage, unnest([rx.svc_dt, appr.svc_dt, fill.svc_dt]) AS day
        FROM {{journeys}}
    )
    WHERE day IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       fills / (SELECT nullif(sum(fills), 0) FROM months WHERE month_start = own.month_start) AS fill_share,
       (
           SELECT sum(fills)::BIGINT FROM months
           WHERE product_group = own.product_group
             AND month_start BETWEEN own.month_start - INTERVAL 2 MONTH AND own.month_start
       ) AS fills_3m
FROM months own

WITH gaps AS (
    SELECT product_group, rx.claim_typ AS rx_status, unnest(['rx_to_appr', 'rx_to_fill', 'appr_to_fill']) AS gap_nm,
           unnest([appr.svc_dt - rx.svc_dt, fill.svc_dt - rx.svc_dt, fill.svc_dt - appr.svc_dt])::INT AS gap
    FROM {{journeys}}
)
SELECT product_group, rx_status, gap_nm, len(sorted) AS journeys,
       sorted[(50 * journeys + 99) // 100] AS p50, sorted[(75 * journeys + 99) // 100] AS p75,
       sorted[(90 * journeys + 99) // 100] AS p90, sorted[-1] AS max_days, list_avg(sorted) AS mean_days
FROM (SELECT * EXCLUDE (gap), list(gap ORDER BY gap) AS sorted FROM gaps WHERE gap IS NOT NULL GROUP BY ALL)

WITH merged AS {{claims_merge_updates}},
states AS (
    SELECT 'before' AS state, * FROM {{milestone_claims}}
    UNION ALL
    SELECT 'after', * FROM (WITH rx_claims AS (FROM merged) SELECT * FROM {{milestone_claims}})
),
fates AS (
    SELECT product_group, milestone,
           min(claim.svc_dt) FILTER (state = 'after') - min(claim.svc_dt) FILTER (state = 'before') AS moved,
           CASE WHEN count(*) = 1 THEN if(min(state) = 'after', 'gained', 'lost')
                WHEN count(DISTINCT claim.seq) = 1 THEN 'unchanged'
                ELSE ['earlier', 'replaced', 'later'][2 + sign(moved)] END AS change
    FROM states
    GROUP BY patient_id, product_group, milestone
)
SELECT product_group, milestone, change, count(*) AS journeys, avg(moved) AS mean_days_moved FROM fates GROUP BY ALL

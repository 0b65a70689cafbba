-- The old and new journeys with each value of each attribute of each milestone, and the totals of both sides.
WITH builds AS (
    SELECT true AS is_later, * FROM {{milestone_claims}}
    UNION ALL
    SELECT false, *
    FROM (WITH rx_claims AS (FROM main.rx_claims WHERE loaded_ts < '2024-01-01') SELECT * FROM {{milestone_claims}})
),
sides AS (
    SELECT *, if(claim.seq = min(claim.seq) OVER (PARTITION BY is_later, patient_id, milestone), 'Y', 'N') AS flag
    FROM builds
    QUALIFY NOT is_later OR count(*) OVER (PARTITION BY patient_id, product_group, milestone) = 1
),
cells AS (
    SELECT is_later, milestone,
           unnest(['product_group', 'lifecycle_status', 'chnl_cd', 'prim_plan_key', 'supplier_id', 'opc_30_index',
                   'new_to_class_flag']) AS attribute_nm,
           unnest([product_group, claim.lifecycle_status, claim.chnl_cd, claim.prim_plan_key::VARCHAR,
                   claim.supplier_id::VARCHAR, claim.final_opc_30_index::VARCHAR, flag]) AS value
    FROM sides
)
SELECT *, sum(old_journeys) OVER test AS all_old, sum(new_journeys) OVER test AS all_new,
       (old_journeys + new_journeys) / (all_old + all_new) AS pooled,
       (old_journeys - pooled * all_old) ** 2 / nullif(pooled * all_old, 0)
           + (new_journeys - pooled * all_new) ** 2 / nullif(pooled * all_new, 0) AS contribution
FROM (
    SELECT milestone, attribute_nm, value,
           count(*) FILTER (NOT is_later) AS old_journeys, count(*) FILTER (is_later) AS new_journeys
    FROM cells GROUP BY ALL
)
WINDOW test AS (PARTITION BY milestone, attribute_nm)

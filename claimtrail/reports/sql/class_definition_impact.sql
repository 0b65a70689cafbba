WITH firsts AS (
    SELECT patient_id, product_group, ['rx', 'appr', 'fill'][stage] AS milestone, min(seq) AS seq
    FROM {{sequenced_claims}} JOIN products ON ndc = ndc_cd JOIN range(1, 4) stages(stage) ON stage <= status_rank
    WHERE status_rank <= 3 AND patient_id IS NOT NULL AND seq IS NOT NULL AND encounter_final_claim_yn IS NOT NULL
    GROUP BY ALL
),
journeys AS (
    SELECT *, seq = min(seq) OVER (PARTITION BY patient_id, milestone) AS was_new
    FROM firsts
    WHERE product_group IN (SELECT unnest(basket) FROM {{default_study}})
),
class_firsts AS (
    SELECT basket_nm, patient_id, milestone, min(seq) AS class_seq
    FROM firsts JOIN market_baskets USING (product_group)
    GROUP BY ALL
),
flags AS (
    SELECT *, coalesce(seq = class_seq, false) AS is_new
    FROM (SELECT * FROM journeys, (SELECT DISTINCT basket_nm FROM market_baskets))
    LEFT JOIN class_firsts USING (basket_nm, patient_id, milestone)
)
SELECT basket_nm AS class_nm, milestone, product_group, count(*) AS reached,
       count(*) FILTER (is_new) AS new_to_class,
       count(*) FILTER (is_new AND NOT was_new) AS gained,
       count(*) FILTER (was_new AND NOT is_new) AS lost,
       basket_nm = CASE milestone WHEN 'rx' THEN 'CLASS 00' WHEN 'appr' THEN 'CORE' ELSE 'FAMILY' END AS is_chosen
FROM flags
GROUP BY basket_nm, milestone, product_group

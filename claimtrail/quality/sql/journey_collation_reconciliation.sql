-- Loose matching is exact matching on tables whose codes have all been given one spelling.
WITH tidy_claims AS (
    SELECT * REPLACE (
        upper(lower(rtrim(claim_typ, ' '))) AS claim_typ,
        upper(lower(rtrim(encounter_final_claim_yn, ' '))) AS encounter_final_claim_yn,
        lower(rtrim(ndc_cd, ' ')) AS ndc_cd)
    FROM rx_claims
),
tidy_products AS (
    SELECT lower(rtrim(ndc, ' ')) AS ndc, name AS product_group
    FROM products JOIN (SELECT unnest(basket) AS name FROM {{default_study}})
    ON lower(rtrim(product_group, ' ')) = lower(name)
),
flagged AS (
    SELECT * EXCLUDE (claim), claim.seq AS seq,
           if(claim.seq = min(claim.seq) OVER (PARTITION BY is_loose, patient_id, milestone), 'Y', 'N') AS flag
    FROM (
        SELECT false AS is_loose, * FROM {{milestone_claims}}
        UNION ALL
        SELECT true, *
        FROM (WITH rx_claims AS (FROM tidy_claims), products AS (FROM tidy_products) FROM {{milestone_claims}})
    )
)
SELECT patient_id, product_group, milestone,
       min(seq) FILTER (NOT is_loose) AS exact_seq, min(flag) FILTER (NOT is_loose) AS exact_flag,
       min(seq) FILTER (is_loose) AS loose_seq, min(flag) FILTER (is_loose) AS loose_flag,
       CASE WHEN exact_seq IS NULL THEN 'added'
            WHEN exact_seq <> loose_seq THEN 'moved' ELSE 'reflagged' END AS change_nm
FROM flagged
GROUP BY patient_id, product_group, milestone
HAVING exact_seq IS DISTINCT FROM loose_seq OR exact_flag <> loose_flag

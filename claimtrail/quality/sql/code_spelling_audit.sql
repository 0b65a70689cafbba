WITH known AS (
    SELECT 'claim_typ' AS column_nm, unnest(['RJ', 'RV', 'PD']) AS code
    UNION SELECT 'encounter_final_claim_yn', unnest(['Y', 'N'])
    UNION SELECT reason, unnest(['69', '76', '56', 'N8'])
          FROM unnest(['reject_cd', 'rjct_rsn_2_cd', 'rjct_rsn_3_cd']) r(reason)
    UNION SELECT 'ndc_cd', ndc FROM products
    UNION SELECT 'data_grade', data_grade FROM data_grades
    UNION SELECT 'product_group', unnest(basket) FROM {{default_study}}
),
used AS (
    FROM (UNPIVOT (
        SELECT claim_typ, encounter_final_claim_yn, ndc_cd, data_grade, reject_cd, rjct_rsn_2_cd, rjct_rsn_3_cd
        FROM rx_claims
    ) ON COLUMNS(*) INTO NAME column_nm VALUE spelling)
    UNION ALL
    SELECT 'product_group', product_group
    FROM rx_claims JOIN (SELECT DISTINCT lower(rtrim(ndc, ' ')) AS drug, product_group FROM products)
    ON drug = lower(rtrim(ndc_cd, ' '))
)
SELECT u.column_nm, spelling, min(code) AS code, claim_rows
FROM (SELECT column_nm, spelling, count(*) AS claim_rows FROM used GROUP BY ALL) u
JOIN known k ON k.column_nm = u.column_nm AND lower(rtrim(code, ' ')) = lower(rtrim(spelling, ' '))
WHERE NOT EXISTS (FROM known WHERE known.column_nm = u.column_nm AND known.code = spelling)
GROUP BY ALL

WITH mentions AS (
    SELECT 'products' AS dimension_nm, ndc AS key_txt, true AS listed, [product_group] AS meaning FROM products
    UNION ALL SELECT 'pharmacies', pharmacy_id::VARCHAR, true, NULL FROM pharmacies
    UNION ALL SELECT 'data_grades', data_grade, true, NULL FROM data_grades
    UNION ALL SELECT 'products', ndc_cd, false, NULL FROM rx_claims
    UNION ALL SELECT 'pharmacies', pharmacy_id::VARCHAR, false, NULL FROM rx_claims
    UNION ALL SELECT 'data_grades', data_grade, false, NULL FROM rx_claims
)
SELECT dimension_nm, key_txt,
       CASE WHEN NOT bool_or(listed) THEN 'missing'
            WHEN count(DISTINCT meaning) > 1 THEN 'conflicting'
            ELSE 'repeated' END AS problem,
       count(*) FILTER (listed) AS dimension_rows, count(*) FILTER (NOT listed) AS claim_rows
FROM mentions
WHERE key_txt IS NOT NULL
GROUP BY ALL
HAVING dimension_rows <> 1

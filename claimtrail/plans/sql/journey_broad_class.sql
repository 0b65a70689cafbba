WITH study AS (
    SELECT * REPLACE (basket || ['PELDRUZA', 'VUNTORIX'] AS class_basket)
    FROM {{default_study}}
)
SELECT * FROM {{study_summary}}

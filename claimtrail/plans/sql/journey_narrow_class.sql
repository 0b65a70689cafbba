WITH study AS (
    SELECT * REPLACE (['QUORVEX', 'QUORVEX XR', 'TELBRANO'] AS class_basket)
    FROM {{default_study}}
)
SELECT * FROM {{study_summary}}

WITH study AS (
    SELECT * REPLACE (['QUORVEX', 'TELBRANO', 'TELBRANO PEN', 'DULKAPRENE'] AS basket, true AS by_marketed_name)
    FROM {{default_study}}
)
SELECT * RENAME (product_group AS mkted_prod_nm) FROM {{study_summary}}

WITH RECURSIVE fills AS (
    SELECT product_group, lead(product_group) OVER (PARTITION BY patient_id ORDER BY seq, product_group) AS next_group
    FROM {{basket_claims}}
    WHERE claim_typ = 'PD'
),
chances AS (
    SELECT product_group, next_group, count(*) / sum(count(*)) OVER (PARTITION BY product_group) AS chance
    FROM fills
    WHERE next_group IS NOT NULL
    GROUP BY product_group, next_group
    UNION ALL
    SELECT product_group, product_group, if(count(next_group) = 0, 1, 0) FROM fills GROUP BY product_group
),
shares AS (
    SELECT product_group, 0 AS step_no,
           count(*) FILTER (next_group IS NULL) / (SELECT count(*) FROM fills WHERE next_group IS NULL) AS share
    FROM fills
    GROUP BY product_group
    UNION ALL
    SELECT next_group, step_no + 1, sum(share * chance)
    FROM shares JOIN chances USING (product_group)
    WHERE step_no < 24
    GROUP BY ALL
)
SELECT * FROM shares

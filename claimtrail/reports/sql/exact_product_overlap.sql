-- The true counts that approx_product_overlap estimates.
SELECT a.basket_nm, a.product_group AS group_a, b.product_group AS group_b,
       len(list_intersect(a.patients, b.patients)) AS both_patients,
       len(a.patients) - both_patients AS only_a, len(b.patients) - both_patients AS only_b,
       only_a + only_b + both_patients AS either_patients
FROM {{basket_patients}} a JOIN {{basket_patients}} b ON a.basket_nm = b.basket_nm AND a.product_group < b.product_group

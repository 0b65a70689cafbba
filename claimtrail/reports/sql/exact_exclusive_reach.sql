-- The true counts that approx_exclusive_reach estimates.
SELECT basket_nm, product_group, count(*) AS patients, count(*) FILTER (products = 1) AS exclusive_patients,
       max(everyone) AS basket_patients
FROM (
    SELECT *, count(*) OVER (PARTITION BY basket_nm, patient) AS products,
           count(DISTINCT patient) OVER (PARTITION BY basket_nm) AS everyone
    FROM (SELECT basket_nm, product_group, unnest(patients) AS patient FROM {{basket_patients}})
)
GROUP BY ALL

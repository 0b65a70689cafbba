-- The drug codes of the default basket, once for each of their products.
SELECT DISTINCT ndc AS ndc_cd, product_group
FROM products
WHERE product_group IN (SELECT unnest(basket) FROM {{default_study}})

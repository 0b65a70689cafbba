WITH paid AS (SELECT DISTINCT * FROM rx_claims WHERE claim_typ = 'PD')
SELECT DISTINCT ndc, mkted_prod_nm, mkted_prod_typ_cd,
       (MAP {'T': 'BRAND', 'G': 'GENERIC', 'B': 'BRANDED GENERIC'})[mkted_prod_typ_cd] AS product_type,
       (SELECT count(*) FROM paid WHERE ndc_cd = ndc) AS paid_claims
FROM products

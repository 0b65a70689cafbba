-- Each basket's products with the list of their distinct patients, for those that have any.
SELECT basket_nm, product_group, patients
FROM (SELECT DISTINCT basket_nm, product_group FROM market_baskets)
JOIN (
    SELECT product_group, list(DISTINCT patient_id) AS patients
    FROM rx_claims JOIN products ON ndc = ndc_cd
    WHERE claim_typ = 'PD' AND patient_id IS NOT NULL
    GROUP BY product_group
) USING (product_group)

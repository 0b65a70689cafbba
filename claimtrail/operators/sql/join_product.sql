SELECT prim_claim_id, patient_id, svc_dt, claim_typ, ndc_cd, product_group
FROM rx_claims JOIN {{basket_codes}} USING (ndc_cd)

SELECT prim_claim_id, patient_id, svc_dt, claim_typ, ndc_cd
FROM rx_claims
WHERE ndc_cd IN (SELECT ndc_cd FROM {{basket_codes}})

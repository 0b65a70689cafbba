SELECT prim_claim_id, patient_id, svc_dt, claim_typ, ndc_cd, product_group,
       data_grade, lifecycle_status, plan_lvl, pt_fin_data_lvl, cob_yn, pharmacy_id, chnl_cd
FROM {{enriched_claims}}
LEFT JOIN (SELECT DISTINCT ndc, product_group FROM products WHERE product_group IS NOT NULL) ON ndc = ndc_cd

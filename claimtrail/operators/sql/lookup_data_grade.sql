SELECT prim_claim_id, patient_id, svc_dt, claim_typ, data_grade, lifecycle_status, plan_lvl, pt_fin_data_lvl, cob_yn
FROM {{enriched_claims}}

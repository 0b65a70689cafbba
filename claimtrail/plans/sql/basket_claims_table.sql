SELECT patient_id, product_group, seq,
       row_number() OVER (PARTITION BY patient_id, product_group ORDER BY seq) AS claim_no,
       prim_claim_id, ndc_cd, svc_dt, claim_typ, encounter_final_claim_yn, rej_code, pharmacy_id, provider_id,
       prim_plan_key, days_supply_cnt, final_opc, lifecycle_status, chnl_cd
FROM {{basket_claims}}

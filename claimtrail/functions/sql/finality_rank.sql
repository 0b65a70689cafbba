SELECT prim_claim_id, patient_id, svc_dt, claim_typ, encounter_final_claim_yn, finality_rank
FROM {{sequenced_claims}}

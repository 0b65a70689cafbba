SELECT prim_claim_id, patient_id, svc_dt, claim_typ, reject_cd, rej_code FROM {{sequenced_claims}}

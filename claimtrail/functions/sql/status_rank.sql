SELECT prim_claim_id, patient_id, svc_dt, claim_typ, status_rank FROM {{sequenced_claims}}

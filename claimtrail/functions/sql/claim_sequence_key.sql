SELECT prim_claim_id, patient_id, svc_dt, claim_typ, seq FROM {{sequenced_claims}}

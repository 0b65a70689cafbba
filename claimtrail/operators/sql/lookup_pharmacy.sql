SELECT prim_claim_id, patient_id, svc_dt, claim_typ, pharmacy_id, chnl_cd FROM {{enriched_claims}}

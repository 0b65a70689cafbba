SELECT prim_claim_id, patient_id, svc_dt, claim_typ FROM rx_claims WHERE claim_typ IN ('RV', 'PD')

SELECT prim_claim_id, patient_id, svc_dt, claim_typ, encounter_final_claim_yn
FROM rx_claims
WHERE encounter_final_claim_yn IS NOT NULL

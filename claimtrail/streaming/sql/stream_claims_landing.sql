SELECT DISTINCT *
FROM rx_claims
WHERE claim_typ IN ('RJ', 'RV', 'PD') AND patient_id IS NOT NULL AND svc_dt IS NOT NULL AND prim_claim_id IS NOT NULL

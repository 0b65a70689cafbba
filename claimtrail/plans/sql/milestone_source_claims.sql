SELECT k.patient_id, c.seq, product_group, milestone,
       c.* EXCLUDE (patient_id, status_rank, finality_rank, seq, rej_code)
FROM {{milestone_claims}} k JOIN {{sequenced_claims}} c ON k.patient_id = c.patient_id AND k.claim.seq = c.seq

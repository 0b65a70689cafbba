SELECT DISTINCT ON (patient_id, product_group) patient_id, product_group, seq AS first_appr_seq
FROM {{candidate_claims}}
WHERE status_rank >= 2
ORDER BY seq NULLS LAST

SELECT DISTINCT ON (patient_id, product_group) patient_id, product_group, seq AS first_fill_seq
FROM {{candidate_claims}}
WHERE status_rank >= 3
ORDER BY seq NULLS LAST

SELECT DISTINCT ON (patient_id, product_group) patient_id, product_group, seq AS first_rx_seq
FROM {{candidate_claims}}
WHERE status_rank >= 1
ORDER BY seq NULLS LAST

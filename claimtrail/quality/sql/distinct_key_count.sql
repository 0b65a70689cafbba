SELECT count(*) AS row_count, count(DISTINCT (patient_id, product_group)) AS key_count,
       row_count = key_count AS is_unique
FROM {{join_winning_claim}}

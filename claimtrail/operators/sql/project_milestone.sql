WITH chosen AS (SELECT 'rx' AS milestone, * FROM {{candidate_claims}} WHERE patient_id IS NOT NULL AND seq IS NOT NULL)
SELECT patient_id, pharmacy_id, provider_id, product_group, ndc_cd, COLUMNS('^f_(.*)') AS "first_rx_\1"
FROM {{detail_fields}}

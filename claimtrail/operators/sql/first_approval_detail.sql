WITH chosen AS (SELECT 'appr' AS milestone, unnest(appr) FROM {{journeys}} WHERE appr.seq IS NOT NULL)
SELECT patient_id, pharmacy_id, provider_id, product_group, ndc_cd, COLUMNS('^f_(.*)') AS "first_appr_\1"
FROM {{detail_fields}}

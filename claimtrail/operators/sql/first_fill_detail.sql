WITH chosen AS (SELECT 'fill' AS milestone, unnest(fill) FROM {{journeys}} WHERE fill.seq IS NOT NULL)
SELECT patient_id, pharmacy_id, provider_id, product_group, ndc_cd, COLUMNS('^f_(.*)') AS "first_fill_\1"
FROM {{detail_fields}}

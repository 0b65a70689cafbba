WITH chosen AS (SELECT 'rx' AS milestone, unnest(rx) FROM {{journeys}} WHERE rx.seq IS NOT NULL)
SELECT patient_id, pharmacy_id, provider_id, product_group, ndc_cd, COLUMNS('^f_(.*)') AS "first_rx_\1"
FROM {{detail_fields}}

SELECT * FROM {{patient_journey}} ORDER BY patient_id, product_group LIMIT 1000

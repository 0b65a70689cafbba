WITH study AS {{default_study}}
SELECT * FROM {{study_journey}} ORDER BY patient_id, product_group

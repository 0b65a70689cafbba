SELECT patient_id, product_group, pharmacy_id, provider_id, ndc_cd, COLUMNS('^first_') FROM {{sort_journey}}

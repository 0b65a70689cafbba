SELECT patient_id, product_group, COLUMNS('^first_[a-z]+_(date|seq)$'), COLUMNS('^days_'), COLUMNS('^new_to_class_')
FROM {{patient_journey}}

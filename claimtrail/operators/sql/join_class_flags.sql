SELECT *
FROM (
    SELECT patient_id, product_group, rx.seq AS first_rx_seq, appr.seq AS first_appr_seq, fill.seq AS first_fill_seq
    FROM {{journeys}}
)
LEFT JOIN {{new_to_class_attempt}} USING (patient_id, first_rx_seq)
LEFT JOIN {{new_to_class_approval}} USING (patient_id, first_appr_seq)
LEFT JOIN {{new_to_class_fill}} USING (patient_id, first_fill_seq)

SELECT own.*, overall.first_rx_seq AS class_first_seq
FROM {{earliest_per_product}} own LEFT JOIN {{earliest_per_patient}} overall USING (patient_id, first_rx_seq)

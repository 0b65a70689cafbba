WITH firsts AS {{first_attempt}}
SELECT patient_id, first_rx_seq,
       if(patient_id IS NULL OR first_rx_seq IS NULL OR EXISTS (
           FROM firsts other WHERE other.patient_id = own.patient_id AND other.first_rx_seq < own.first_rx_seq
       ), 'N', 'Y') AS new_to_class_rx_flag
FROM firsts own

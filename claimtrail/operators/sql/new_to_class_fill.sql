WITH firsts AS {{first_fill}}
SELECT patient_id, first_fill_seq,
       if(patient_id IS NULL OR first_fill_seq IS NULL OR EXISTS (
           FROM firsts other WHERE other.patient_id = own.patient_id AND other.first_fill_seq < own.first_fill_seq
       ), 'N', 'Y') AS new_to_class_fill_flag
FROM firsts own

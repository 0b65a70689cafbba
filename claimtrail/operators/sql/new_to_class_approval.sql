WITH firsts AS {{first_approval}}
SELECT patient_id, first_appr_seq,
       if(patient_id IS NULL OR first_appr_seq IS NULL OR EXISTS (
           FROM firsts other WHERE other.patient_id = own.patient_id AND other.first_appr_seq < own.first_appr_seq
       ), 'N', 'Y') AS new_to_class_appr_flag
FROM firsts own

SELECT k.patient_id, first_rx_seq, product_group,
       c.* EXCLUDE (patient_id, loaded_ts, payer_msg, status_rank, finality_rank, seq, rej_code)
FROM {{first_attempt}} k JOIN {{sequenced_claims}} c ON k.patient_id = c.patient_id AND first_rx_seq = seq

-- The 31 summary columns of the journey under `study`.
SELECT min_fact_date, max_fact_date, patient_id, pharmacy_id, provider_id, product_group, ndc_cd,
       first_rx_date, first_rx_seq, first_rx_status, first_rx_rej_code, first_rx_prim_plan_key,
       first_rx_lifecycle_status, first_rx_chnl_cd,
       first_appr_date, first_appr_seq, first_appr_status, first_appr_prim_copay,
       first_appr_lifecycle_status, first_appr_chnl_cd, days_rx_to_appr,
       first_fill_date, first_fill_seq, first_fill_opc, first_fill_lifecycle_status, first_fill_chnl_cd,
       days_rx_to_fill, days_appr_to_fill, new_to_class_rx_flag, new_to_class_appr_flag, new_to_class_fill_flag
FROM {{study_journey}}

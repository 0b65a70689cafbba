WITH firsts AS (
    SELECT basket_nm, patient_id, product_group,
           min(svc_dt) AS first_rx_date, min(seq) AS first_rx_seq,
           min(svc_dt) FILTER (status_rank >= 2) AS first_appr_date,
           min(seq) FILTER (status_rank >= 2) AS first_appr_seq,
           min(svc_dt) FILTER (status_rank = 3) AS first_fill_date,
           min(seq) FILTER (status_rank = 3) AS first_fill_seq
    FROM {{sequenced_claims}} JOIN products ON ndc = ndc_cd JOIN market_baskets USING (product_group)
    WHERE status_rank <= 3 AND patient_id IS NOT NULL AND seq IS NOT NULL AND encounter_final_claim_yn IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (first_appr_date - first_rx_date)::INT AS days_rx_to_appr,
       (first_fill_date - first_rx_date)::INT AS days_rx_to_fill,
       (first_fill_date - first_appr_date)::INT AS days_appr_to_fill,
       ['Y', 'N'][1 + (first_rx_seq > min(first_rx_seq) OVER basket)::INT] AS new_to_class_rx_flag,
       ['Y', 'N'][1 + (first_appr_seq > min(first_appr_seq) OVER basket)::INT] AS new_to_class_appr_flag,
       ['Y', 'N'][1 + (first_fill_seq > min(first_fill_seq) OVER basket)::INT] AS new_to_class_fill_flag
FROM firsts
WINDOW basket AS (PARTITION BY basket_nm, patient_id)

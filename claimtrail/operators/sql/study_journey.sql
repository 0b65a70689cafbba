-- The 88-column journey under the one-row `study`, which the including statement defines.
WITH grouped AS (
    SELECT DISTINCT c.* EXCLUDE (payer_msg), s.*, if(by_marketed_name, mkted_prod_nm, product_group) AS product
    FROM {{enriched_claims}} c JOIN products ON ndc = ndc_cd
    JOIN study s ON list_contains(
        basket || coalesce(class_basket, []), if(by_marketed_name, mkted_prod_nm, product_group))
    WHERE patient_id IS NOT NULL AND seq IS NOT NULL AND status_rank <= 3
      AND encounter_final_claim_yn IS NOT NULL AND (finality_rank = 1 OR NOT final_only)
),
competing AS (SELECT *, unnest(['rx', 'appr', 'fill'][:status_rank]) AS milestone FROM grouped),
chosen AS (
    SELECT *, min(seq) FILTER (list_contains(coalesce(class_basket, basket), product))
                  OVER (PARTITION BY patient_id, milestone) AS class_seq
    FROM competing
    WHERE milestone <> 'rx'
       OR if(reject_cd IS NULL, keep_null_reject, NOT list_contains(exclude_reject_codes, reject_cd))
    QUALIFY row_number() OVER (PARTITION BY patient_id, product, milestone ORDER BY seq) = 1
),
details AS (
    SELECT *, if(seq = class_seq, 'Y', 'N') AS flag FROM {{detail_fields}} WHERE list_contains(basket, product)
),
rx AS (
    SELECT patient_id, pharmacy_id, provider_id, product AS product_group, ndc_cd,
           COLUMNS('^f_(.*)') AS "first_rx_\1", flag
    FROM details WHERE milestone = 'rx'
),
appr AS (SELECT patient_id, product, COLUMNS('^f_(.*)') AS "first_appr_\1", flag FROM details WHERE milestone = 'appr'),
fill AS (SELECT patient_id, product, COLUMNS('^f_(.*)') AS "first_fill_\1", flag FROM details WHERE milestone = 'fill')
SELECT (SELECT min(svc_dt)::TIMESTAMP FROM rx_claims) AS min_fact_date,
       (SELECT max(svc_dt)::TIMESTAMP FROM rx_claims) AS max_fact_date,
       rx.* EXCLUDE (flag),
       appr.* EXCLUDE (patient_id, product, first_appr_rej_code, flag),
       (first_appr_date - first_rx_date)::INT AS days_rx_to_appr,
       fill.* EXCLUDE (patient_id, product, first_fill_status, first_fill_rej_code, flag),
       (first_fill_date - first_rx_date)::INT AS days_rx_to_fill,
       (first_fill_date - first_appr_date)::INT AS days_appr_to_fill,
       rx.flag AS new_to_class_rx_flag, appr.flag AS new_to_class_appr_flag, fill.flag AS new_to_class_fill_flag
FROM rx
LEFT JOIN appr ON (appr.patient_id, appr.product) = (rx.patient_id, rx.product_group)
LEFT JOIN fill ON (fill.patient_id, fill.product) = (rx.patient_id, rx.product_group)

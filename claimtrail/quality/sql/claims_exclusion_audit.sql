SELECT supplier_id,
       CASE WHEN ndc_cd IS NULL OR ndc_cd NOT IN (SELECT ndc FROM products) THEN 'unknown_ndc'
            WHEN ndc_cd NOT IN (SELECT ndc_cd FROM {{basket_codes}}) THEN 'outside_basket'
            WHEN claim_typ IS NULL OR claim_typ NOT IN ('RJ', 'RV', 'PD') THEN 'unknown_status'
            WHEN encounter_final_claim_yn IS NULL THEN 'null_final_flag'
            WHEN patient_id IS NULL THEN 'null_patient'
            WHEN svc_dt IS NULL THEN 'null_date'
            WHEN prim_claim_id IS NULL THEN 'null_claim_id'
            ELSE 'usable' END AS reason,
       sum(copies)::BIGINT AS row_count, count(*) AS claim_count, min(svc_dt) AS min_svc_dt, max(svc_dt) AS max_svc_dt
FROM (SELECT *, count(*) AS copies FROM rx_claims GROUP BY ALL)
GROUP BY 1, 2

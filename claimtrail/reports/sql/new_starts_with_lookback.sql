WITH claim_days AS (SELECT DISTINCT patient_id, product_group, svc_dt FROM {{basket_claims}})
SELECT s.patient_id, s.product_group, s.svc_dt AS start_date,
       max(e.svc_dt) FILTER (e.product_group = s.product_group) AS previous_date,
       if(bool_or(e.svc_dt >= s.svc_dt - 365), 'N', 'Y') AS new_to_class_flag
FROM claim_days s LEFT JOIN claim_days e ON e.patient_id = s.patient_id AND e.svc_dt < s.svc_dt
WHERE s.svc_dt >= (SELECT min(svc_dt) + 365 FROM rx_claims)
GROUP BY 1, 2, 3
HAVING previous_date IS NULL OR previous_date < s.svc_dt - 365

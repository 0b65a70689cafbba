SELECT patient_id, product_group,
       rx.svc_dt AS first_rx_date, appr.svc_dt AS first_appr_date, fill.svc_dt AS first_fill_date,
       (appr.svc_dt - rx.svc_dt)::INT AS days_rx_to_appr,
       (fill.svc_dt - rx.svc_dt)::INT AS days_rx_to_fill,
       (fill.svc_dt - appr.svc_dt)::INT AS days_appr_to_fill
FROM {{journeys}}

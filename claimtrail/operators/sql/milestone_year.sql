SELECT patient_id, product_group, year(rx.svc_dt)::INT AS first_rx_year,
       year(appr.svc_dt)::INT AS first_appr_year, year(fill.svc_dt)::INT AS first_fill_year
FROM {{journeys}}

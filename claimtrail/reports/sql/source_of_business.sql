WITH paid AS (SELECT * FROM {{basket_claims}} WHERE claim_typ = 'PD'),
starts AS (
    SELECT s.*, p.product_group AS prior_group, p.svc_dt AS prior_fill_date
    FROM (SELECT patient_id, product_group, min(svc_dt) AS first_fill_date FROM paid GROUP BY ALL) s
    LEFT JOIN paid p
      ON p.patient_id = s.patient_id AND p.product_group <> s.product_group AND p.svc_dt < first_fill_date
    QUALIFY row_number() OVER (PARTITION BY s.patient_id, s.product_group ORDER BY p.svc_dt DESC, p.product_group) = 1
)
SELECT *,
       CASE WHEN prior_group IS NULL THEN 'new'
            WHEN EXISTS (
                FROM paid p
                WHERE p.patient_id = s.patient_id AND p.product_group = prior_group AND p.svc_dt > first_fill_date
            ) THEN 'add_on'
            ELSE 'switch' END AS source_nm
FROM starts s

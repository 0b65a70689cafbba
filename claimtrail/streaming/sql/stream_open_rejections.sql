SELECT patient_id, product_group, count(*) AS rejections, min(svc_dt) AS first_rx_date, max(svc_dt) AS last_reject_date,
       first(reject_cd ORDER BY svc_dt DESC, seq) AS reject_cd,
       first(prim_plan_key ORDER BY svc_dt DESC, seq) AS prim_plan_key,
       first(provider_id ORDER BY svc_dt DESC, seq) AS provider_id
FROM {{basket_claims}}
GROUP BY ALL
HAVING bool_and(claim_typ = 'RJ')

SELECT j.patient_id, j.product_group, j.fill.svc_dt AS first_fill_date,
       count(*) FILTER (c.claim_typ = 'RJ') AS rejections, count(*) FILTER (c.claim_typ = 'RV') AS reversals,
       count(DISTINCT c.svc_dt) AS days_tried, count(DISTINCT c.prim_plan_key) AS plans_tried,
       count(DISTINCT c.pharmacy_id) AS pharmacies_tried,
       last(c.reject_cd ORDER BY c.seq) FILTER (c.claim_typ = 'RJ') AS last_reject_cd
FROM {{journeys}} j LEFT JOIN {{basket_claims}} c
  ON c.patient_id = j.patient_id AND c.product_group = j.product_group AND c.seq < coalesce(j.fill.seq, '~')
GROUP BY ALL

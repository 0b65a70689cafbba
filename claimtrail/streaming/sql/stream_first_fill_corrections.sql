WITH merged AS {{claims_merge_updates}}
SELECT patient_id, product_group, first(svc_dt ORDER BY seq) AS first_fill_date,
       first(prim_claim_id ORDER BY seq) AS prim_claim_id, count(*) AS paid_claims
FROM (WITH rx_claims AS (FROM merged) SELECT * FROM {{basket_claims}})
WHERE claim_typ = 'PD'
GROUP BY ALL

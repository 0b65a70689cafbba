SELECT product_group, appr.final_opc_30_index AS cost_band, count(*) AS approvals,
       count(*) FILTER (appr.claim_typ = 'RV') AS reversed_first,
       count(*) FILTER (fill.seq IS NULL OR fill.svc_dt - appr.svc_dt > 30) AS abandoned,
       abandoned / approvals AS abandonment_rate, avg(appr.final_opc_30) AS mean_opc_30
FROM {{journeys}}
WHERE appr.seq IS NOT NULL
GROUP BY 1, 2

SELECT product_group, date_trunc('week', svc_dt)::DATE AS week_start,
       count(*) FILTER (claim_typ = 'RJ') AS rejected, count(*) FILTER (claim_typ = 'RV') AS reversed,
       count(*) FILTER (claim_typ = 'PD') AS paid,
       count(*) FILTER (claim_typ = 'RJ' AND encounter_final_claim_yn = 'N') AS hidden_rejected,
       rejected / count(*) AS reject_rate
FROM {{basket_claims}}
GROUP BY 1, 2

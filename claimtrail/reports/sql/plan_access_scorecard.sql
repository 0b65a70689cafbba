SELECT *, rejected / attempts AS reject_rate,
       sum(rejected) OVER product / sum(attempts) OVER product AS group_reject_rate
FROM (
    SELECT product_group, rx.prim_plan_key AS prim_plan_key, count(*) AS attempts,
           count(*) FILTER (rx.claim_typ = 'RJ') AS rejected,
           count(*) FILTER (rx.claim_typ = 'RJ' AND appr.svc_dt - rx.svc_dt <= 30) AS overturned_30,
           count(*) FILTER (rx.claim_typ = 'RJ' AND appr.prim_plan_key <> rx.prim_plan_key) AS changed_plan,
           count(*) FILTER (rx.claim_typ = 'RJ' AND appr.seq IS NULL) AS never_approved
    FROM {{journeys}}
    GROUP BY ALL
)
WINDOW product AS (PARTITION BY product_group)

-- The plans that are clustered, with their two rates.
SELECT rx.prim_plan_key AS prim_plan_key, count(*) AS attempts, avg((rx.claim_typ = 'RJ')::INT) AS reject_rate,
       avg((appr.seq IS NOT NULL AND fill.seq IS NULL)::INT) AS unfilled_rate
FROM {{journeys}}
WHERE rx.prim_plan_key IS NOT NULL
GROUP BY ALL
HAVING attempts >= 10

-- The journeys that the abandonment model scores, with their true outcome.
SELECT patient_id, product_group, fill.seq IS NULL OR fill.svc_dt - appr.svc_dt > 30 AS abandoned
FROM {{journeys}}
WHERE appr.svc_dt >= '2024-01-01'

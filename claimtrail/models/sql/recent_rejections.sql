-- The journeys that the rejection model scores, with their true outcome.
SELECT patient_id, product_group, rx.claim_typ = 'RJ' AS rejected FROM {{journeys}} WHERE rx.svc_dt >= '2024-01-01'

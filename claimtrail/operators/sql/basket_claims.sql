-- The distinct candidate claims that have a patient, a date and an id.
SELECT DISTINCT * FROM {{candidate_claims}} WHERE patient_id IS NOT NULL AND seq IS NOT NULL

WITH merged AS {{claims_merge_updates}}
SELECT * FROM (WITH rx_claims AS (FROM merged) SELECT * FROM {{patient_journey}})

SELECT '5' AS step, 'patient_journey' AS table_name, count(*) AS row_count, true AS is_timed FROM {{journeys}}

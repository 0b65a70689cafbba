SELECT step, table_name, row_count FROM qc_tracker
UNION ALL SELECT '5', 'patient_journey', count(*) FROM {{journeys}}

-- The step, name and row count of each table of a default build.
SELECT '1A' AS step, 'first_attempt' AS table_name, count(*) AS row_count FROM {{first_attempt}}
UNION ALL SELECT '1B', 'first_attempt_detail', count(*) FROM {{first_attempt_detail}}
UNION ALL SELECT '2A', 'first_approval', count(*) FROM {{first_approval}}
UNION ALL SELECT '2B', 'first_approval_detail', count(*) FROM {{first_approval_detail}}
UNION ALL SELECT '3A', 'first_fill', count(*) FROM {{first_fill}}
UNION ALL SELECT '3B', 'first_fill_detail', count(*) FROM {{first_fill_detail}}
UNION ALL SELECT '4A', 'new_to_class_attempt', count(*) FROM {{new_to_class_attempt}}
UNION ALL SELECT '4B', 'new_to_class_approval', count(*) FROM {{new_to_class_approval}}
UNION ALL SELECT '4C', 'new_to_class_fill', count(*) FROM {{new_to_class_fill}}
UNION ALL SELECT '5', 'patient_journey', count(*) FROM {{patient_journey}}

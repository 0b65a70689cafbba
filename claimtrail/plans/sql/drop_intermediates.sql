SELECT table_name, step = '5' AS is_present, if(step = '5', row_count, NULL) AS row_count FROM {{built_table_sizes}}
UNION ALL SELECT 'qc_tracker', true, 10

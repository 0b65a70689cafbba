WITH stored AS MATERIALIZED (
    SELECT '1A' AS step, patient_id, first_rx_seq AS seq FROM {{first_attempt}}
    UNION ALL SELECT '1B', patient_id, first_rx_seq FROM {{first_attempt_detail}}
    UNION ALL SELECT '2A', patient_id, first_appr_seq FROM {{first_approval}}
    UNION ALL SELECT '2B', patient_id, first_appr_seq FROM {{first_approval_detail}}
    UNION ALL SELECT '3A', patient_id, first_fill_seq FROM {{first_fill}}
    UNION ALL SELECT '3B', patient_id, first_fill_seq FROM {{first_fill_detail}}
    UNION ALL SELECT '4A', patient_id, first_rx_seq FROM {{new_to_class_attempt}}
    UNION ALL SELECT '4B', patient_id, first_appr_seq FROM {{new_to_class_approval}}
    UNION ALL SELECT '4C', patient_id, first_fill_seq FROM {{new_to_class_fill}}
    UNION ALL SELECT '5', patient_id, first_rx_seq FROM {{patient_journey}}
),
steps(step, table_name, follows) AS (
    VALUES ('1A', 'first_attempt', NULL), ('1B', 'first_attempt_detail', '1A'),
           ('2A', 'first_approval', NULL), ('2B', 'first_approval_detail', '2A'),
           ('3A', 'first_fill', NULL), ('3B', 'first_fill_detail', '3A'),
           ('4A', 'new_to_class_attempt', '1A'), ('4B', 'new_to_class_approval', '2A'),
           ('4C', 'new_to_class_fill', '3A'), ('5', 'patient_journey', '1B')
),
expected AS (
    SELECT *, if(follows IS NULL, NULL, (
        SELECT count(*) FROM stored
        WHERE stored.step = follows AND (steps.step LIKE '4%' OR patient_id IS NOT NULL AND seq IS NOT NULL)
    )) AS expected_rows
    FROM steps
)
SELECT e.step, table_name, count(s.step) AS row_count,
       count(s.step) - count(patient_id) AS unknown_patient_rows,
       count(patient_id) FILTER (seq IS NULL) AS unsequenced_rows,
       min(seq) AS first_seq, max(seq) AS last_seq, expected_rows, count(s.step) - expected_rows AS surplus_rows
FROM expected e LEFT JOIN stored s ON s.step = e.step
GROUP BY e.step, table_name, expected_rows

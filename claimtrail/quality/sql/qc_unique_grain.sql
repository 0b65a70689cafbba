SELECT *, row_count = key_count AS is_unique
FROM (
    SELECT 'one' AS tie_mode, count(*) AS row_count, count(DISTINCT (patient_id, product_group)) AS key_count
    FROM {{patient_journey}}
    UNION ALL
    SELECT 'all', count(*), count(DISTINCT (patient_id, product_group)) FROM {{patient_journey_all_ties}}
)

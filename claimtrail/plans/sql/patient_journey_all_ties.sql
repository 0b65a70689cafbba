WITH repeats AS (
    SELECT patient_id, product_group,
           product(claim_copies * greatest(pharmacy_rows, 1) * sharing_groups)::BIGINT AS times
    FROM {{milestone_repeats}}
    GROUP BY ALL
)
SELECT * EXCLUDE (copy_no)
FROM (
    SELECT journey.*, unnest(range(times)) AS copy_no
    FROM {{patient_journey}} journey JOIN repeats USING (patient_id, product_group)
)

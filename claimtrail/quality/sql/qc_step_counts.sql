WITH details AS (
    SELECT milestone, sum(claim_copies * greatest(pharmacy_rows, 1))::BIGINT AS n
    FROM {{milestone_repeats}}
    GROUP BY ALL
),
sizes AS (
    SELECT (SELECT count(*) FROM {{first_attempt}}) AS a1,
           (SELECT count(*) FROM {{first_approval}}) AS a2,
           (SELECT count(*) FROM {{first_fill}}) AS a3,
           coalesce((SELECT n FROM details WHERE milestone = 'rx'), 0) AS b1,
           coalesce((SELECT n FROM details WHERE milestone = 'appr'), 0) AS b2,
           coalesce((SELECT n FROM details WHERE milestone = 'fill'), 0) AS b3,
           (SELECT count(*) FROM {{patient_journey_all_ties}}) AS journey
)
SELECT unnest(range(1, 11))::INT AS row_no,
       unnest(['1A', '1B', '2A', '2B', '3A', '3B', '4A', '4B', '4C', '5']) AS step,
       unnest([a1, b1, a2, b2, a3, b3, a1, a2, a3, journey]) AS row_count,
       unnest([NULL, b1 - a1, NULL, b2 - a2, NULL, b3 - a3, 0, 0, 0, journey - b1]) AS row_change
FROM sizes

WITH study AS (
    SELECT * REPLACE (true AS final_only)
    FROM {{default_study}}
)
SELECT * FROM {{study_summary}}

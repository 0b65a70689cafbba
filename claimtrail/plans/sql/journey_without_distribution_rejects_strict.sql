WITH study AS (
    SELECT * REPLACE (['R6', '4W'] AS exclude_reject_codes, false AS keep_null_reject)
    FROM {{default_study}}
)
SELECT * FROM {{study_summary}}

WITH study AS {{default_study}}
SELECT * FROM {{study_summary}}

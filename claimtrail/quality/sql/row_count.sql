SELECT count(*) AS row_count FROM {{first_attempt}}

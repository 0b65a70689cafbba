SELECT * FROM {{first_attempt}}

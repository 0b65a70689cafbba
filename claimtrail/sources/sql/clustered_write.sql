SELECT * FROM {{first_fill}}

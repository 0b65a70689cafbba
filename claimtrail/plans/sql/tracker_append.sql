SELECT * FROM {{built_table_sizes}} WHERE step IN ('1A', '2A', '3A')

SELECT * FROM {{union_milestone_counts}} WHERE category = '3-FIRST FILL'

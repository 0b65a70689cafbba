SELECT row_number() OVER (
           ORDER BY first_rx_year NULLS FIRST, first_rx_lifecycle_status NULLS FIRST, category)::INT AS row_no, *
FROM {{union_milestone_counts}}

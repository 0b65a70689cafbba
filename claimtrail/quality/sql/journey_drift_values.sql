SELECT milestone, attribute_nm, value, old_journeys, new_journeys,
       old_journeys / nullif(all_old, 0) AS old_share, new_journeys / nullif(all_new, 0) AS new_share, contribution,
       (new_journeys - pooled * all_new)
           / nullif(sqrt(pooled * all_new * (1 - pooled) * all_old / (all_old + all_new)), 0) AS residual
FROM {{refresh_value_counts}}

WITH tests AS (
    SELECT milestone, attribute_nm,
           coalesce(sum(old_journeys), 0)::BIGINT AS old_journeys,
           coalesce(sum(new_journeys), 0)::BIGINT AS new_journeys,
           count(v.old_journeys) AS distinct_values,
           if(distinct_values > 1, sum(contribution), NULL) AS chi_square,
           if(distinct_values > 1, sum(abs(new_share - old_share)) / 2, NULL) AS distance
    FROM unnest(['rx', 'appr', 'fill']) m(milestone)
    CROSS JOIN unnest(['product_group', 'lifecycle_status', 'chnl_cd', 'prim_plan_key', 'supplier_id', 'opc_30_index',
                       'new_to_class_flag']) a(attribute_nm)
    LEFT JOIN {{journey_drift_values}} v USING (milestone, attribute_nm)
    GROUP BY milestone, attribute_nm
)
-- The distribution function is a sum of Poisson-like terms, of which those far beyond the statistic vanish.
SELECT *, coalesce(list_sum([
           exp(degrees / 2 * ln(nullif(chi_square, 0) / 2) - chi_square / 2 - lgamma(degrees / 2 + 1))
           FOR degrees IN range(distinct_values - 1, distinct_values + 2 * chi_square::BIGINT + 400, 2)
       ]) > 0.999, false) AS drifted
FROM tests

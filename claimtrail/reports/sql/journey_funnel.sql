SELECT (grouping(product_group) + grouping(attempt_year))::INT AS total_level, product_group, attempt_year,
       count(*) AS attempts, count(*) FILTER (rx.claim_typ = 'RJ') AS rejected_first,
       count(appr.seq) AS approved, count(fill.seq) AS filled, count(DISTINCT patient_id) AS patients,
       approved / attempts AS approval_rate, filled / attempts AS fill_rate
FROM (SELECT *, year(rx.svc_dt)::INT AS attempt_year FROM {{journeys}})
GROUP BY ROLLUP (product_group, attempt_year)
HAVING count(*) > 0

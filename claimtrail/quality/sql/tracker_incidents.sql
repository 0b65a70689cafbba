WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY step, table_name ORDER BY completed_time, row_count) AS place,
           place - row_number() OVER (PARTITION BY step, table_name, verdict ORDER BY completed_time, row_count) AS run
    FROM {{tracker_anomalies}}
)
SELECT *, level / nullif(baseline, 0) AS level_ratio
FROM (
    SELECT step, table_name, row_number() OVER (PARTITION BY step, table_name ORDER BY min(place)) AS incident_no,
           verdict,
           CASE first(is_lasting ORDER BY place) WHEN true THEN 'shift' WHEN false THEN 'fault' ELSE 'open' END AS kind,
           min(completed_time) AS first_time, max(completed_time) AS last_time, count(*) AS flagged_counts,
           first(baseline ORDER BY place) AS baseline, quantile_disc(row_count, 0.5) AS level
    FROM runs
    WHERE verdict IN ('high', 'low')
    GROUP BY step, table_name, verdict, run
)

SELECT *, row_count - previous_count AS row_change, row_change / nullif(previous_count, 0) AS change_rate
FROM (
    SELECT row_number() OVER history AS row_no, *,
           if(lag(step) OVER history = step, lag(row_count) OVER history, NULL) AS previous_count
    FROM (SELECT step, table_name, completed_time, row_count, count(*) AS copies FROM qc_tracker GROUP BY ALL)
    WINDOW history AS (ORDER BY step, completed_time, row_count, table_name)
)

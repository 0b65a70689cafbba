WITH listed AS (
    SELECT *, row_number() OVER series AS place,
           list(row_count::HUGEINT) OVER (series ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS counts
    FROM (SELECT DISTINCT step, table_name, completed_time, row_count FROM qc_tracker)
    WINDOW series AS (PARTITION BY step, table_name ORDER BY completed_time, row_count)
),
centred AS (
    SELECT *, if(place > 9, counts[place - 9:place - 1], NULL) AS earlier, list_sort(earlier)[5] AS centre FROM listed
),
ranged AS (SELECT *, list_sort([abs(n - centre) FOR n IN earlier])[5] AS width FROM centred),
sided AS (
    SELECT *, [if(abs(n - centre) > 6 * width AND 10 * abs(n - centre) > centre, if(n > centre, 'high', 'low'), 'ok')
               FOR n IN counts[place:place + 2]] AS sides
    FROM ranged
)
SELECT step, table_name, completed_time, row_count, centre::BIGINT AS baseline, width::BIGINT AS spread,
       if(place > 9, sides[1], 'unjudged') AS verdict,
       if(verdict IN ('high', 'low') AND len(sides) = 3, sides[2] = verdict AND sides[3] = verdict, NULL) AS is_lasting
FROM sided

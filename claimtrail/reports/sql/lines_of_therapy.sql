WITH covered AS (
    SELECT DISTINCT patient_id, product_group,
           svc_dt + unnest(range(if(days_supply_cnt > 0, least(days_supply_cnt, 365), 1)))::INT AS day
    FROM {{basket_claims}}
    WHERE claim_typ = 'PD'
),
treated AS (
    SELECT patient_id, product_group, day + unnest(range(if(next_day - day - 1 < 60, next_day - day, 1)))::INT AS day
    FROM (SELECT *, lead(day) OVER (PARTITION BY patient_id, product_group ORDER BY day) AS next_day FROM covered)
),
days AS (SELECT patient_id, day, list_sort(list(product_group)) AS products FROM treated GROUP BY ALL),
lines AS (
    SELECT patient_id, products, min(day) AS start_date, max(day) AS end_date
    FROM (SELECT *, day - (row_number() OVER (PARTITION BY patient_id, products ORDER BY day))::INT AS run FROM days)
    GROUP BY patient_id, products, run
)
SELECT patient_id, (row_number() OVER history)::INT AS line_no, array_to_string(products, '+') AS regimen,
       start_date, end_date,
       CASE WHEN lag(end_date) OVER history IS NULL THEN 'first'
            WHEN lag(end_date) OVER history + 1 < start_date THEN 'restart'
            WHEN list_has_all(products, lag(products) OVER history) THEN 'add_on'
            WHEN list_has_all(lag(products) OVER history, products) THEN 'drop'
            ELSE 'switch' END AS change_nm
FROM lines
WINDOW history AS (PARTITION BY patient_id ORDER BY start_date)

WITH paid AS (SELECT * FROM {{basket_claims}} WHERE claim_typ = 'PD'),
covered AS (
    SELECT DISTINCT patient_id, product_group,
           svc_dt + unnest(range(if(days_supply_cnt > 0, least(days_supply_cnt, 365), 1)))::INT AS day
    FROM paid
),
therapies AS (
    SELECT patient_id, product_group, first_fill_date,
           (count(*) FILTER (day < first_fill_date + 365))::INT AS covered_days,
           min(day) FILTER (next_day IS NULL OR next_day - day - 1 >= 60) AS therapy_end_date
    FROM (
        SELECT *, min(day) OVER pair AS first_fill_date, lead(day) OVER pair AS next_day
        FROM covered
        WINDOW pair AS (PARTITION BY patient_id, product_group ORDER BY day)
    )
    GROUP BY ALL
)
SELECT *, therapy_end_date + 60 <= (SELECT max(svc_dt) FROM rx_claims) AS discontinued
FROM (
    SELECT therapies.*, count(*) AS run_fills
    FROM therapies JOIN paid USING (patient_id, product_group)
    WHERE svc_dt <= therapy_end_date
    GROUP BY ALL
)

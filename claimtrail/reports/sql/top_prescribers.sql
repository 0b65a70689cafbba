SELECT product_group, attempt_year,
       row_number() OVER (market ORDER BY attempts DESC, filled DESC, provider_id)::INT AS rank_no,
       provider_id, attempts, filled, attempts / sum(attempts) OVER market AS share
FROM (
    SELECT product_group, year(rx.svc_dt)::INT AS attempt_year, rx.provider_id AS provider_id,
           count(*) AS attempts, count(fill.seq) AS filled
    FROM {{journeys}}
    WHERE rx.provider_id IS NOT NULL
    GROUP BY ALL
)
WINDOW market AS (PARTITION BY product_group, attempt_year)
QUALIFY rank_no <= 20

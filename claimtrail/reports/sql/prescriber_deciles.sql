WITH prescribers AS (
    SELECT rx.provider_id AS provider_id, count(*) AS attempts, count(DISTINCT product_group) AS product_count
    FROM {{journeys}}
    WHERE rx.provider_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, (10 - 10 * volume_above // sum(attempts) OVER ())::INT AS decile
FROM (
    SELECT *, (SELECT coalesce(sum(attempts), 0)::BIGINT FROM prescribers WHERE attempts > own.attempts) AS volume_above
    FROM prescribers own
)

WITH observed AS (
    SELECT j.patient_id, product_group, rx.svc_dt AS first_rx_date,
           list_distinct(flatten(list(range(
               greatest(active_from - rx.svc_dt, -365), least(active_to - rx.svc_dt, 90) + 1
           )) FILTER (active_from <= active_to))) AS offsets
    FROM {{journeys}} j LEFT JOIN (
        SELECT * REPLACE (coalesce(active_to, (SELECT max(svc_dt) FROM rx_claims)) AS active_to) FROM patient_activity
    ) USING (patient_id)
    GROUP BY ALL
)
SELECT patient_id, product_group, first_rx_date,
       coalesce(len([d FOR d IN offsets IF d < 0]), 0)::INT AS lookback_days,
       coalesce(len([d FOR d IN offsets IF d > 0]), 0)::INT AS lookforward_days,
       if(lookback_days = 365, 'Y', 'N') AS lookback_flag, if(lookforward_days = 90, 'Y', 'N') AS lookforward_flag
FROM observed

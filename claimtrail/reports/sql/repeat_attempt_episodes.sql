WITH RECURSIVE tries AS (
    SELECT * FROM {{basket_claims}}
    QUALIFY svc_dt <= coalesce(
        min(svc_dt) FILTER (claim_typ = 'PD') OVER (PARTITION BY patient_id, product_group), svc_dt)
),
episodes AS (
    SELECT patient_id, product_group, 1 AS episode_no, min(svc_dt) AS start_date FROM tries GROUP BY ALL
    UNION ALL
    SELECT patient_id, product_group, episode_no + 1, min(svc_dt)
    FROM episodes JOIN tries USING (patient_id, product_group)
    WHERE svc_dt > start_date + 30
    GROUP BY ALL
)
SELECT episodes.*, max(svc_dt) AS last_date, count(*) AS claims,
       ['rejected', 'abandoned', 'filled'][max(status_rank)] AS outcome
FROM episodes JOIN tries USING (patient_id, product_group)
WHERE svc_dt BETWEEN start_date AND start_date + 30
GROUP BY 1, 2, 3, 4

WITH attempts AS (
    SELECT patient_id, product_group, first(c ORDER BY seq) AS rx,
           first(c ORDER BY seq) FILTER (encounter_final_claim_yn = 'Y') AS final_rx
    FROM {{basket_claims}} c
    GROUP BY ALL
)
SELECT product_group, count(*) AS journeys, count(*) FILTER (rx.claim_typ = 'RJ') AS rejected_all,
       count(final_rx.seq) AS journeys_final, count(*) FILTER (final_rx.claim_typ = 'RJ') AS rejected_final,
       count(*) FILTER (rx.claim_typ = 'RJ' AND final_rx.claim_typ IN ('RV', 'PD')) AS hidden_only,
       count(*) FILTER (final_rx.svc_dt > rx.svc_dt) AS date_moved,
       rejected_all / journeys AS reject_rate_all, rejected_final / nullif(journeys_final, 0) AS reject_rate_final
FROM attempts
GROUP BY product_group

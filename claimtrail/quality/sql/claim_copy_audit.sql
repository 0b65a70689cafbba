SELECT supplier_id, count(*) AS claims, count(*) FILTER (copies > 1) AS repeated_claims,
       count(*) FILTER (versions > 1) AS conflicting_claims, sum(copies - 1)::BIGINT AS surplus_rows,
       max(copies) AS most_copies
FROM (
    SELECT min(supplier_id) AS supplier_id, count(*) AS copies, count(DISTINCT c) AS versions
    FROM rx_claims c
    GROUP BY prim_claim_id, patient_id, svc_dt, claim_typ
)
GROUP BY ALL

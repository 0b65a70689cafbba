WITH usable AS (SELECT DISTINCT * FROM claim_updates WHERE prim_claim_id IS NOT NULL AND change_cd IN ('U', 'D')),
live AS (
    SELECT * FROM usable own
    WHERE NOT EXISTS (
        FROM usable other
        WHERE other.prim_claim_id = own.prim_claim_id AND other.update_id > own.update_id
          AND other.loaded_ts <= own.loaded_ts
    )
),
versions AS (SELECT DISTINCT * FROM rx_claims UNION ALL BY NAME SELECT * FROM live WHERE change_cd = 'U')
SELECT own.prim_claim_id, own.patient_id, own.svc_dt, own.claim_typ, own.update_id, own.ndc_cd,
       own.encounter_final_claim_yn, own.prim_plan_key, own.final_opc, own.loaded_ts AS valid_from,
       arg_min(later.loaded_ts, later.update_id) AS valid_to, arg_min(later.change_cd, later.update_id) AS closed_by
FROM versions own
LEFT JOIN live later ON later.prim_claim_id = own.prim_claim_id AND coalesce(later.update_id > own.update_id, true)
GROUP BY ALL

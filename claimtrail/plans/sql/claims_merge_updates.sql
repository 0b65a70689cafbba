WITH latest AS (
    SELECT DISTINCT ON (prim_claim_id) *
    FROM claim_updates
    WHERE prim_claim_id IS NOT NULL AND change_cd IN ('U', 'D')
    ORDER BY update_id DESC
)
SELECT * FROM rx_claims ANTI JOIN latest USING (prim_claim_id)
UNION
SELECT * EXCLUDE (update_id, change_cd) FROM latest WHERE change_cd = 'U'

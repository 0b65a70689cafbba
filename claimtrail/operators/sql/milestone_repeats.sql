-- Each reached milestone with the three counts by which it multiplies a journey that keeps repeats.
SELECT patient_id, product_group, milestone, claim.prim_claim_id AS prim_claim_id,
       (SELECT count(*) FROM {{sequenced_claims}} c WHERE c.patient_id = r.patient_id AND c.seq = r.claim.seq)
           AS claim_copies,
       (SELECT count(*) FROM pharmacies p WHERE p.pharmacy_id = r.claim.pharmacy_id) AS pharmacy_rows,
       count(*) OVER (PARTITION BY patient_id, milestone, claim.seq) AS sharing_groups
FROM {{milestone_claims}} r

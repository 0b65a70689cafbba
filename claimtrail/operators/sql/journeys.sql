-- Each patient and product with the whole claim of each milestone, read off the ordered history.
SELECT patient_id, product_group,
       history[1] AS rx,
       [claim FOR claim IN history IF claim.claim_typ <> 'RJ'][1] AS appr,
       [claim FOR claim IN history IF claim.claim_typ = 'PD'][1] AS fill
FROM (SELECT patient_id, product_group, list(c ORDER BY seq) AS history FROM {{basket_claims}} c GROUP BY ALL)

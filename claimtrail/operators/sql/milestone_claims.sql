-- Each journey once for every milestone that it reached, with that milestone's claim.
SELECT *
FROM (
    SELECT patient_id, product_group, unnest(['rx', 'appr', 'fill']) AS milestone, unnest([rx, appr, fill]) AS claim
    FROM {{journeys}}
)
WHERE claim.seq IS NOT NULL

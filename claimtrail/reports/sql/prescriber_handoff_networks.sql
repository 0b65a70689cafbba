-- Every prescriber takes over any smaller label from a prescriber with a patient in common, until none changes.
WITH RECURSIVE visits AS (
    SELECT DISTINCT *
    FROM (
        SELECT patient_id, unnest([rx.provider_id, appr.provider_id, fill.provider_id]) AS provider_id
        FROM {{journeys}}
    )
    WHERE provider_id IS NOT NULL
),
links AS (SELECT DISTINCT a.provider_id, b.provider_id AS other FROM visits a JOIN visits b USING (patient_id)),
spread (provider_id, network_id) USING KEY (provider_id) AS (
    SELECT DISTINCT provider_id, provider_id FROM visits
    UNION ALL
    SELECT other, min(changed.network_id)
    FROM spread changed JOIN links USING (provider_id) JOIN recurring.spread known ON known.provider_id = other
    WHERE changed.network_id < known.network_id
    GROUP BY other
)
SELECT *
FROM spread JOIN (
    SELECT network_id, count(DISTINCT provider_id) AS network_size, count(DISTINCT patient_id) AS network_patients
    FROM spread JOIN visits USING (provider_id)
    GROUP BY ALL
) USING (network_id)

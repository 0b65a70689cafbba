WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents WHERE doc_id IS NOT NULL),
places AS (SELECT doc_id, bytes, unnest(range(1, octet_length(bytes) + 1)) AS place FROM texts),
strings AS (
    SELECT doc_id, place, hex(bytes[place:place]) AS byte,
        CASE WHEN place + 199 <= octet_length(bytes) THEN md5_number(bytes[place:place + 199]) END AS digest
    FROM places
),
repeated AS (SELECT digest FROM strings WHERE digest IS NOT NULL GROUP BY digest HAVING count(*) > 1),
judged AS (
    SELECT doc_id, place, byte,
        count(repeated.digest) OVER (PARTITION BY doc_id ORDER BY place ROWS 199 PRECEDING) > 0 AS removed
    FROM strings LEFT JOIN repeated ON strings.digest = repeated.digest
),
runs AS (SELECT *, removed > lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM judged)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM texts LEFT JOIN runs USING (doc_id)
GROUP BY doc_id

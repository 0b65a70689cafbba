-- Each vector's links to others of its label at a cosine of 0.93 or more, and the least id that they lead to.
WITH RECURSIVE vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS components
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other_id
    FROM vectors AS a JOIN vectors AS b ON a.label = b.label AND a.vec_id != b.vec_id
    WHERE if(len(a.components) = len(b.components), list_cosine_similarity(a.components, b.components), 0) >= 0.93
), reachable AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT reachable.vec_id, links.other_id FROM reachable JOIN links ON links.vec_id = reachable.reached
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
    min(reached) AS component_id,
    min(reached) = vec_id AS kept
FROM reachable
GROUP BY vec_id

-- For each id divisible by 50, the five highest inner products among all other vectors, in steps of 1/256.
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), products AS (
    SELECT
        query.vec_id AS query_id,
        other.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(query.steps, other.steps)]), 0)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM products
QUALIFY rank <= 5

WITH usable AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT
        asked.vec_id AS query_id,
        found.vec_id,
        coalesce(list_sum([x * found.vector[place] FOR x, place IN asked.vector]), 0)::BIGINT AS score
    FROM usable AS asked, usable AS found
    WHERE asked.vec_id % 50 = 0 AND found.vec_id <> asked.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5

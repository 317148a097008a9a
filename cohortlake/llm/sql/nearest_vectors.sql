WITH points AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT
        asked.vec_id AS query_id,
        other.vec_id,
        ifnull(list_sum([pair[1] * pair[2] FOR pair IN list_zip(asked.point, other.point)]), 0)::BIGINT AS score
    FROM points AS asked
    JOIN points AS other ON other.vec_id <> asked.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5

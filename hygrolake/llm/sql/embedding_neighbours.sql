WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE list_count(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND list_count(list_filter(embedding, lambda x: x <> 0)) > 0
)
SELECT q.vec_id AS query_id,
    row_number() OVER (PARTITION BY q.vec_id ORDER BY score DESC, c.vec_id)::INTEGER AS rank,
    c.vec_id,
    score
FROM usable q
JOIN usable c ON c.vec_id <> q.vec_id,
    LATERAL (SELECT list_dot_product(q.v, c.v) / (sqrt(list_dot_product(q.v, q.v)) * sqrt(list_dot_product(c.v, c.v))) AS score)
WHERE q.vec_id % 50 = 0
QUALIFY rank <= 5

WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
)
SELECT q.vec_id AS query_id,
       row_number() OVER (PARTITION BY q.vec_id ORDER BY list_inner_product(q.vector, v.vector) DESC, v.vec_id)::INT AS rank,
       v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
FROM vectors AS q JOIN vectors AS v ON q.vec_id <> v.vec_id
WHERE q.vec_id % 50 = 0
QUALIFY rank <= 5

WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place,
        floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS value
    FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
),
scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id, sum(asked.value * other.value)::BIGINT AS score
    FROM components AS asked JOIN components AS other USING (place)
    WHERE asked.vec_id % 50 = 0 AND asked.vec_id <> other.vec_id
    GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 5

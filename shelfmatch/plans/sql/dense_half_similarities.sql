WITH halves AS MATERIALIZED (
    SELECT id, features[1:32]::DOUBLE[] AS q, features[33:64]::DOUBLE[] AS t
    FROM pair_vectors
    WHERE len(features) = 64 AND len(list_filter(features, lambda x: isfinite(x))) = 64
),
measured AS (
    SELECT id, list_distance(q, t) AS e,
        coalesce(list_dot_product(q, t)
            / nullif(sqrt(list_dot_product(q, q) * list_dot_product(t, t)), 0), 0) AS c
    FROM halves
)
SELECT id, if(abs(c) < 1e-9, 0, c) AS cosine, if(abs(1 - c) < 1e-9, 0, 1 - c) AS cosine_distance,
    if(e < 1e-9, 0, e) AS euclidean
FROM pair_vectors LEFT JOIN measured USING (id)

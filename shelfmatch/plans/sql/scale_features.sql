WITH cells AS (
    SELECT id, generate_subscripts(features, 1) AS place, unnest(features)::DOUBLE AS x
    FROM pair_vectors
    WHERE len(features) = 64 AND len(list_filter(features, lambda x: isfinite(x))) = 64
),
deviations AS (
    SELECT place, if(min(x) = max(x), 1, stddev_pop(x)) AS deviation FROM cells GROUP BY place
),
scaled AS (
    SELECT id, list(x / deviation ORDER BY place) AS scaled_features
    FROM cells JOIN deviations USING (place)
    GROUP BY id
)
SELECT id, scaled_features FROM pair_vectors LEFT JOIN scaled USING (id)

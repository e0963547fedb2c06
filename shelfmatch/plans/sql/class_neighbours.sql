WITH points AS (
    SELECT id, median_relevance, features::DOUBLE[] AS v,
        count(*) OVER (PARTITION BY median_relevance) AS size
    FROM pair_vectors
    WHERE median_relevance BETWEEN 1 AND 4
        AND len(features) = 64 AND len(list_filter(features, lambda x: isfinite(x))) = 64
),
distances AS (
    SELECT a.id, median_relevance, b.id AS neighbour_id, list_distance(a.v, b.v) AS distance
    FROM points a JOIN points b USING (median_relevance)
    WHERE a.id != b.id AND a.size < (SELECT max(size) FROM points)
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY distance, neighbour_id))::INT neighbour_no,
    median_relevance, neighbour_id, distance
FROM distances
QUALIFY neighbour_no <= 4

WITH rated AS (
    SELECT model, median_relevance, unnest([1, 2, 3, 4]) AS rating, unnest([d1, d2, d3, d4]) score
    FROM (SELECT DISTINCT * FROM scored_pairs)
    WHERE median_relevance BETWEEN 1 AND 4
        AND isfinite(d1) AND isfinite(d2) AND isfinite(d3) AND isfinite(d4)
),
points AS (
    SELECT *, row_number() OVER falling AS point_no,
        sum(hits) OVER falling AS tp, sum(misses) OVER falling AS fp,
        sum(hits) OVER curve AS positives, sum(misses) OVER curve AS negatives
    FROM (
        SELECT model, rating, score, count(*) FILTER (median_relevance = rating) AS hits,
            count(*) FILTER (median_relevance != rating) AS misses
        FROM rated
        GROUP BY ALL
    )
    WINDOW curve AS (PARTITION BY model, rating),
        falling AS (PARTITION BY model, rating ORDER BY score DESC)
)
SELECT model, rating, point_no, score AS threshold,
    fp / nullif(negatives, 0) AS fpr, tp / nullif(positives, 0) AS tpr
FROM points
UNION ALL
SELECT DISTINCT model, rating, 0, NULL, 0 / nullif(negatives, 0), 0 / nullif(positives, 0)
FROM points

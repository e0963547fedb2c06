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
        SELECT model, target, score, count(*) FILTER (median_relevance = rating) AS hits,
            count(*) FILTER (median_relevance != rating) AS misses
        FROM (SELECT *, unnest([rating::VARCHAR, 'micro']) AS target FROM rated)
        GROUP BY ALL
    )
    WINDOW curve AS (PARTITION BY model, target),
        falling AS (PARTITION BY model, target ORDER BY score DESC)
)
SELECT model, target, point_no, score AS threshold,
    tp / (tp + fp) AS precision_score, tp / nullif(positives, 0) AS recall_score
FROM points
UNION ALL
SELECT DISTINCT model, target, 0, NULL, 1, 0 FROM points

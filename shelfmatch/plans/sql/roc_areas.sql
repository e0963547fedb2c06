WITH bases AS (
    SELECT model, median_relevance, unnest(['decision', 'probability']) AS basis,
        unnest([[d1, d2, d3, d4], [p1, p2, p3, p4]]) AS scores
    FROM (SELECT DISTINCT * FROM scored_pairs)
    WHERE median_relevance BETWEEN 1 AND 4
),
cases AS (
    SELECT model, basis, median_relevance, unnest([1, 2, 3, 4]) AS rating, unnest(scores) AS score
    FROM bases
    WHERE len(list_filter(scores, lambda x: isfinite(x))) = 4
),
ranked AS (
    SELECT *, (median_relevance = rating)::INT AS hit,
        rank() OVER (PARTITION BY model, basis, rating ORDER BY score)
            + (count(*) OVER (PARTITION BY model, basis, rating, score) - 1) / 2 AS mid_rank
    FROM cases
),
areas AS (
    SELECT model, basis, rating::VARCHAR AS target,
        (sum(hit * mid_rank) - sum(hit) * (sum(hit) + 1) / 2)
            / nullif(sum(hit) * sum(1 - hit), 0) AS roc_auc
    FROM ranked
    GROUP BY ALL
)
SELECT * FROM areas
UNION ALL
SELECT model, basis, 'mean', avg(roc_auc) FROM areas GROUP BY ALL

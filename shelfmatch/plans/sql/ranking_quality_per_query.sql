WITH used AS (
    SELECT DISTINCT model, query, id, 2 ** (median_relevance - 1) - 1 AS gain,
        round(p1 + 2 * p2 + 3 * p3 + 4 * p4, 9) AS expected
    FROM scored_pairs
    WHERE median_relevance BETWEEN 1 AND 4 AND query IS NOT NULL
        AND isfinite(p1) AND isfinite(p2) AND isfinite(p3) AND isfinite(p4)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY model, query ORDER BY expected DESC, id) AS place,
        row_number() OVER (PARTITION BY model, query ORDER BY gain DESC) AS ideal
    FROM used
)
SELECT model, query, count(*) AS n_pairs, sum(gain / log2(place + 1)) AS dcg,
    dcg / nullif(sum(gain / log2(ideal + 1)), 0) AS ndcg,
    sum(gain / log2(place + 1)) FILTER (place <= 10)
        / nullif(sum(gain / log2(ideal + 1)) FILTER (ideal <= 10), 0) AS ndcg_at_10
FROM ranked
GROUP BY model, query

WITH rated AS (
    SELECT model, fold, median_relevance, unnest([1, 2, 3, 4]) AS rating,
        unnest([p1, p2, p3, p4]) score
    FROM (SELECT DISTINCT * FROM scored_pairs)
    WHERE median_relevance BETWEEN 1 AND 4 AND prediction BETWEEN 1 AND 4
        AND isfinite(p1) AND isfinite(p2) AND isfinite(p3) AND isfinite(p4)
),
points AS (
    SELECT *, row_number() OVER falling AS point_no,
        sum(hits) OVER falling AS tp, sum(misses) OVER falling AS fp,
        sum(hits) OVER curve AS positives, sum(misses) OVER curve AS negatives
    FROM (
        SELECT model, fold, target, score, count(*) FILTER (median_relevance = rating) AS hits,
            count(*) FILTER (median_relevance != rating) AS misses
        FROM (SELECT *, unnest([rating::VARCHAR, 'micro']) AS target FROM rated)
        GROUP BY ALL
    )
    WINDOW curve AS (PARTITION BY model, fold, target),
        falling AS (PARTITION BY model, fold, target ORDER BY score DESC)
),
used AS (
    SELECT DISTINCT *, median_relevance AS i, prediction AS j
    FROM scored_pairs
    WHERE i BETWEEN 1 AND 4 AND j BETWEEN 1 AND 4
        AND isfinite(p1) AND isfinite(p2) AND isfinite(p3) AND isfinite(p4)
),
expected AS (
    SELECT model, fold, sum((i - j) ** 2 * a.n * b.n) AS spread
    FROM (SELECT model, fold, i, count(*) AS n FROM used GROUP BY ALL) a
    JOIN (SELECT model, fold, j, count(*) AS n FROM used GROUP BY ALL) b USING (model, fold)
    GROUP BY ALL
),
agreement AS (
    SELECT model, fold, count(*) AS n_pairs, count(*) FILTER (i != j) AS n_errors,
        sqrt(avg((i - j) ** 2)) AS rmse,
        1 - sum((i - j) ** 2) / nullif(any_value(spread) / count(*), 0) AS kappa
    FROM used JOIN expected USING (model, fold)
    GROUP BY ALL
),
scores AS (
    SELECT model, fold, 'kappa' AS metric, kappa AS value FROM agreement
    UNION ALL
    SELECT model, fold, 'ap_' || target,
        coalesce(sum(hits / nullif(positives, 0) * tp / (tp + fp)), 0)
    FROM points
    GROUP BY ALL
)
SELECT model, metric, count(value) AS n_folds,
    if(abs(avg(value)) < 1e-9, 0, avg(value)) AS score_mean,
    if(stddev_pop(value) < 1e-9, 0, stddev_pop(value)) AS score_std
FROM scores
GROUP BY ALL

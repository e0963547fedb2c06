WITH used AS (
    SELECT DISTINCT *, median_relevance AS i, prediction AS j
    FROM scored_pairs
    WHERE i BETWEEN 1 AND 4 AND j BETWEEN 1 AND 4
),
expected AS (
    SELECT model, sum((i - j) ** 2 * a.n * b.n) AS spread
    FROM (SELECT model, i, count(*) AS n FROM used GROUP BY ALL) a
    JOIN (SELECT model, j, count(*) AS n FROM used GROUP BY ALL) b USING (model)
    GROUP BY ALL
),
agreement AS (
    SELECT model, count(*) AS n_pairs, count(*) FILTER (i != j) AS n_errors,
        sqrt(avg((i - j) ** 2)) AS rmse,
        1 - sum((i - j) ** 2) / nullif(any_value(spread) / count(*), 0) AS kappa
    FROM used JOIN expected USING (model)
    GROUP BY ALL
)
SELECT * REPLACE (if(abs(kappa) < 1e-9, 0, kappa) AS kappa) FROM agreement

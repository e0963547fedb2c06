WITH used AS (
    SELECT DISTINCT *, median_relevance AS i, prediction AS j
    FROM scored_pairs
    WHERE i BETWEEN 1 AND 4 AND j BETWEEN 1 AND 4 AND scored_at IS NOT NULL
),
days AS (SELECT *, make_timestamp(epoch_us(scored_at))::DATE AS scored_day FROM used),
expected AS (
    SELECT model, scored_day, sum((i - j) ** 2 * a.n * b.n) AS spread
    FROM (SELECT model, scored_day, i, count(*) AS n FROM days GROUP BY ALL) a
    JOIN (SELECT model, scored_day, j, count(*) AS n FROM days GROUP BY ALL) b
        USING (model, scored_day)
    GROUP BY ALL
),
agreement AS (
    SELECT model, scored_day, count(*) AS n_pairs, count(*) FILTER (i != j) AS n_errors,
        sqrt(avg((i - j) ** 2)) AS rmse,
        1 - sum((i - j) ** 2) / nullif(any_value(spread) / count(*), 0) AS kappa
    FROM days JOIN expected USING (model, scored_day)
    GROUP BY ALL
)
SELECT * REPLACE (if(abs(kappa) < 1e-9, 0, kappa) AS kappa) FROM agreement

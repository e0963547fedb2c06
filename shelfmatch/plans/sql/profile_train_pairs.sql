WITH queries AS (
    SELECT count(DISTINCT product_title) AS titles
    FROM train_pairs WHERE query IS NOT NULL GROUP BY query
),
titles AS (
    SELECT count(*) AS n, count(DISTINCT query) AS queries
    FROM train_pairs WHERE product_title IS NOT NULL GROUP BY product_title
)
SELECT count(*) AS n_rows, count(DISTINCT id) AS n_ids, count(DISTINCT query) AS n_queries,
    count(DISTINCT product_title) AS n_titles,
    (SELECT avg(titles) FROM queries) AS mean_titles_per_query,
    (SELECT count(*) FROM titles WHERE n >= 2) AS n_repeated_titles,
    (SELECT count(*) FROM titles WHERE queries >= 2) AS n_multi_query_titles
FROM train_pairs

WITH frequent AS (
    SELECT product_title, count(DISTINCT query) AS n_queries
    FROM train_pairs
    WHERE product_title IS NOT NULL
    GROUP BY product_title
    ORDER BY count(*) DESC, product_title
    LIMIT 385
)
SELECT id, product_title, n_queries,
    row_number() OVER (PARTITION BY product_title ORDER BY query NULLS LAST, id) AS row_no,
    query, median_relevance
FROM (SELECT DISTINCT * FROM train_pairs) JOIN frequent USING (product_title)
WHERE n_queries >= 2

WITH pairs AS (SELECT DISTINCT *, median_relevance AS rating FROM train_pairs),
slots AS (
    SELECT *, unnest([1, 2, 3, 4]) AS rating
    FROM (
        SELECT query, row_number() OVER (ORDER BY min(id)) AS query_no
        FROM pairs WHERE query IS NOT NULL GROUP BY query
    )
)
SELECT query, rating, count(id) OVER (slot ORDER BY id) AS row_no, query_no,
    count(id) OVER slot AS group_size, id, product_title
FROM slots LEFT JOIN pairs USING (query, rating)
WINDOW slot AS (PARTITION BY query, rating)

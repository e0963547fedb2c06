WITH pairs AS (SELECT DISTINCT *, median_relevance AS rating FROM train_pairs),
slots AS (
    SELECT *, unnest([1, 2, 3, 4]) AS rating
    FROM (
        SELECT product_title, row_number() OVER (ORDER BY count(*) DESC, product_title) AS title_no
        FROM pairs WHERE product_title IS NOT NULL GROUP BY product_title
    )
)
SELECT product_title, rating, count(id) OVER (slot ORDER BY id) AS row_no, title_no,
    count(id) OVER slot AS group_size, id, query
FROM slots LEFT JOIN pairs USING (product_title, rating)
WINDOW slot AS (PARTITION BY product_title, rating)

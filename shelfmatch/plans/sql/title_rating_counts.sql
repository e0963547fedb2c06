SELECT product_title, count(*) AS n_rows,
    count(*) FILTER (median_relevance = 1) AS n_rating_1,
    count(*) FILTER (median_relevance = 2) AS n_rating_2,
    count(*) FILTER (median_relevance = 3) AS n_rating_3,
    count(*) FILTER (median_relevance = 4) AS n_rating_4
FROM train_pairs
WHERE product_title IS NOT NULL
GROUP BY product_title

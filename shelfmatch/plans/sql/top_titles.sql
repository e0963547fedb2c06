SELECT product_title, count(*) AS n_rows,
    (row_number() OVER (ORDER BY count(*) DESC, product_title))::INT AS frequency_rank
FROM train_pairs
WHERE product_title IS NOT NULL
GROUP BY product_title
QUALIFY frequency_rank <= 385

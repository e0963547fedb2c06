SELECT query, count(*) AS n_rows, count(DISTINCT product_title) AS n_titles,
    row_number() OVER (ORDER BY count(*) DESC, query) AS frequency_rank
FROM train_pairs
WHERE query IS NOT NULL
GROUP BY query

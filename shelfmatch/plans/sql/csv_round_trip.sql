SELECT id, coalesce(query, '') AS query, coalesce(product_title, '') AS product_title,
    coalesce(product_description, '') AS product_description, median_relevance, relevance_variance
FROM train_pairs

SELECT DISTINCT model, id, query, product_title, median_relevance, prediction,
    list_sort([median_relevance, prediction]) IN ([2, 3], [3, 4]) AS is_borderline
FROM scored_pairs
WHERE median_relevance BETWEEN 1 AND 4 AND prediction BETWEEN 1 AND 4
    AND median_relevance != prediction

WITH binned AS (
    SELECT DISTINCT id, if(median_relevance BETWEEN 1 AND 4, median_relevance, 0) AS rating
    FROM train_pairs
)
SELECT rating, count(id) AS n_pairs, count(id) / nullif((SELECT count(*) FROM binned), 0) AS share
FROM (SELECT unnest([0, 1, 2, 3, 4]) AS rating) LEFT JOIN binned USING (rating)
GROUP BY rating

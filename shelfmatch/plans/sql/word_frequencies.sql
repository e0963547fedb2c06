WITH texts AS (
    SELECT unnest(['query', 'product_title', 'product_description']) AS field,
        unnest([query, product_title, product_description]) AS text
    FROM train_pairs
)
SELECT field, word, count(*) AS n_occurrences,
    row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, word) AS frequency_rank
FROM (SELECT field, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS word FROM texts)
GROUP BY field, word

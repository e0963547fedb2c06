WITH documents AS (SELECT DISTINCT id, product_description AS text FROM train_pairs),
counts AS (
    SELECT id, word, count(*) AS tf, count(*) OVER (PARTITION BY word) AS df
    FROM (SELECT id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+')) word FROM documents)
    GROUP BY id, word
)
SELECT *, tf * greatest(0, ln((SELECT count(*) FROM documents) / (1 + df))) AS weight
FROM counts

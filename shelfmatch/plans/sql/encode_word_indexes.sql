WITH pairs AS (
    SELECT DISTINCT 'train' AS source, id, query, product_title, product_description
    FROM train_pairs
    UNION ALL
    SELECT 'test', id, query, product_title, product_description FROM test_pairs
),
tokens AS (
    SELECT source, id, token, row_number() OVER (PARTITION BY source, id ORDER BY raw_place) AS place
    FROM (
        SELECT source, id, unnest(words) AS token, generate_subscripts(words, 1) AS raw_place
        FROM (
            SELECT source, id, regexp_extract_all(
                lower(concat_ws(' ', query, product_title, product_description)),
                '[\p{L}\p{N}_]+') AS words
            FROM pairs
        )
    )
    WHERE token NOT IN (SELECT word FROM stop_words)
),
numbered AS (
    SELECT token AS word,
        row_number() OVER (ORDER BY count(*) DESC, min((id, place))) AS word_no,
        count(*) AS n_occurrences
    FROM tokens WHERE source = 'train'
    GROUP BY token
    QUALIFY word_no < least(count(*) OVER (), sum(count(*)) OVER () // 2)
)
SELECT source, id,
    coalesce(list(coalesce(word_no, 0) ORDER BY place) FILTER (place IS NOT NULL), []) AS word_nos
FROM pairs LEFT JOIN tokens USING (source, id) LEFT JOIN numbered ON word = token
GROUP BY source, id

WITH tokens AS (
    SELECT id, token, row_number() OVER (PARTITION BY id ORDER BY raw_place) AS place
    FROM (
        SELECT id, unnest(words) AS token, generate_subscripts(words, 1) AS raw_place
        FROM (
            SELECT id, regexp_extract_all(
                lower(concat_ws(' ', query, product_title, product_description)),
                '[\p{L}\p{N}_]+') AS words
            FROM (SELECT DISTINCT * FROM train_pairs)
        )
    )
    WHERE token NOT IN (SELECT word FROM stop_words)
),
numbered AS (
    SELECT token AS word,
        row_number() OVER (ORDER BY count(*) DESC, min((id, place))) AS word_no,
        count(*) AS n_occurrences
    FROM tokens
    GROUP BY token
    QUALIFY word_no < least(count(*) OVER (), sum(count(*)) OVER () // 2)
)
SELECT * FROM numbered
UNION ALL
SELECT 'UNK', 0, count(*) - 1 FROM tokens WHERE token NOT IN (SELECT word FROM numbered)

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
)
SELECT centre_word, token AS context_word, count(*) AS n_occurrences
FROM (SELECT id, token AS centre_word, place + unnest([-2, -1, 1, 2]) AS place FROM tokens)
JOIN tokens USING (id, place)
GROUP BY ALL

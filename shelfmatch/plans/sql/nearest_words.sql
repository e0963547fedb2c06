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
vectors AS (
    SELECT word, vector::DOUBLE[] AS v
    FROM word_vectors
    WHERE len(vector) = 256 AND len(list_filter(vector, lambda x: isfinite(x))) = 256
),
probes AS (
    SELECT token AS word
    FROM tokens
    WHERE token IN (SELECT word FROM vectors)
    GROUP BY token
    ORDER BY count(*) DESC, token
    LIMIT 100
),
cosines AS (
    SELECT a.word AS probe, b.word AS neighbour,
        coalesce(list_dot_product(a.v, b.v)
            / nullif(sqrt(list_dot_product(a.v, a.v) * list_dot_product(b.v, b.v)), 0), 0) AS cosine
    FROM probes JOIN vectors a USING (word) JOIN vectors b ON a.word != b.word
)
SELECT probe,
    (row_number() OVER (PARTITION BY probe ORDER BY round(cosine, 9) DESC, neighbour))::INT
        AS neighbour_no,
    neighbour, cosine
FROM cosines
QUALIFY neighbour_no <= 8

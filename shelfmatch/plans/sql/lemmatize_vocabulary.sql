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
swaps (plural, singular) AS (
    VALUES ('s', ''), ('ses', 's'), ('ves', 'f'), ('xes', 'x'), ('zes', 'z'), ('ches', 'ch'),
        ('shes', 'sh'), ('men', 'man'), ('ies', 'y')
),
vocabulary AS (SELECT DISTINCT token FROM tokens),
candidates AS (
    SELECT token, token AS form FROM vocabulary
    UNION ALL
    SELECT token, base FROM vocabulary JOIN irregular_nouns ON inflected = token
    UNION ALL
    SELECT token, left(token, length(token) - length(plural)) || singular
    FROM vocabulary JOIN swaps ON ends_with(token, plural)
    WHERE token NOT IN (SELECT inflected FROM irregular_nouns)
),
lemmas AS (
    SELECT token, first(form ORDER BY length(form), form != token, form) AS lemma
    FROM candidates
    WHERE form IN (SELECT lower(lemma) FROM thesaurus WHERE pos = 'n')
    GROUP BY token
)
SELECT token, coalesce(any_value(lemmas.lemma), token) AS lemma,
    count(lemmas.lemma) > 0 AS is_noun, count(*) AS n_occurrences
FROM tokens LEFT JOIN lemmas USING (token)
GROUP BY token

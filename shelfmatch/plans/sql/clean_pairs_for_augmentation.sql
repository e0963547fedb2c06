WITH texts AS (
    SELECT DISTINCT id, unnest([1, 2, 3]) AS field_no,
        unnest([query, product_title, product_description]) AS text
    FROM train_pairs
),
stripped AS (
    SELECT id, field_no,
        regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(text, '')),
            '[a-z0-9_.+-]+@[a-z0-9-]+\.[a-z0-9.-]+', '', 'g'),
            '(https?|ftp)://([-.\p{L}\p{N}_]|%[0-9a-f]{2})+', '', 'g'),
            '<[^>]*>', '', 'g'),
            '[ㄱ-ㅣ가-힣]|[^\P{Han}\x{9FC4}-\x{10FFFF}]', '', 'g') AS text
    FROM texts
),
tokens AS (
    SELECT id, field_no, unnest(words) AS token, generate_subscripts(words, 1) AS place
    FROM (
        SELECT *, regexp_extract_all(text, '[^[:punct:]\p{Z}\t-\r\x85]+') AS words FROM stripped
    )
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
),
cleaned AS (
    SELECT id,
        string_agg(word, ' ' ORDER BY place) FILTER (field_no = 1) AS clean_query,
        string_agg(word, ' ' ORDER BY place) FILTER (field_no = 2) AS clean_title,
        string_agg(word, ' ' ORDER BY place) FILTER (field_no = 3) AS clean_description
    FROM (SELECT *, coalesce(lemma, token) AS word FROM tokens LEFT JOIN lemmas USING (token))
    WHERE token NOT IN (SELECT word FROM stop_words)
    GROUP BY id
)
SELECT id, median_relevance,
    coalesce(clean_query, '') AS query_preprocessed,
    coalesce(clean_title, '') AS product_title_preprocessed,
    coalesce(clean_description, '') AS product_description_preprocessed
FROM train_pairs LEFT JOIN cleaned USING (id)

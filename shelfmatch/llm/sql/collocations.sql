WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
        unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
),
split AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM split GROUP BY ALL),
frequent AS (
    SELECT lang, phrase, size, count(*) AS f
    FROM (
        SELECT lang, size, unnest(list_transform(
            range(1, len(words) - size + 2),
            lambda i: array_to_string(words[i:i + size - 1], ' '))) AS phrase
        FROM split, range(1, 5) sizes(size)
    )
    GROUP BY ALL
    HAVING f >= 30
),
candidates AS (SELECT *, string_split(phrase, ' ') AS words FROM frequent WHERE size > 1),
cuts AS MATERIALIZED (
    SELECT lang, phrase, f AS a, k,
        array_to_string(words[:k], ' ') AS head, array_to_string(words[k + 1:], ' ') AS rest
    FROM candidates, range(1, 4) places(k)
    WHERE k < size
),
weakest AS (
    SELECT cuts.lang, cuts.phrase, a, heads.f AS l, rests.f AS r,
        (2000000 * a::HUGEINT // (heads.f + rests.f))::BIGINT AS score
    FROM cuts
    LEFT JOIN frequent heads ON heads.lang = cuts.lang AND heads.phrase = head
    LEFT JOIN frequent rests ON rests.lang = cuts.lang AND rests.phrase = rest
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
),
surrounded AS (
    SELECT lang, array_to_string(words[i:j], ' ') AS phrase, max(f) AS longer
    FROM candidates, range(1, 5) starts(i), range(1, 5) ends(j)
    WHERE i < j AND j <= size AND j - i + 1 < size
    GROUP BY 1, 2
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest JOIN totals USING (lang) LEFT JOIN surrounded USING (lang, phrase)
WHERE 100 * coalesce(longer, 0) < 80 * a
QUALIFY rank <= 2000

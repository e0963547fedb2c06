WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
),
windows AS (
    SELECT doc_id, place,
        line || chr(10) || lead(line) OVER doc || chr(10) || lead(line, 2) OVER doc AS content
    FROM lines
    WINDOW doc AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, place FROM windows
    WHERE regexp_matches(content, '[^\x20\x09-\x0D]')
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1
),
marked AS (
    SELECT *, gone AND lag(gone) OVER (PARTITION BY doc_id ORDER BY place) IS NULL AS opens_span
    FROM lines
    LEFT JOIN (SELECT DISTINCT doc_id, place + unnest([0, 1, 2]) AS place, true AS gone FROM repeats)
        USING (doc_id, place)
)
SELECT doc_id, count(line) AS n_lines, count(gone) AS n_removed_lines,
    count(*) FILTER (opens_span) AS n_spans,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (gone IS NULL), ''))
        AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id

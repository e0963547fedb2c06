WITH split AS (
    SELECT record_id, file_name,
        CASE WHEN regexp_full_match(record || ',', '(("([^"]|"")*"|[^",\r\n]*),){6}') THEN
            list_transform(
                regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1),
                lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field))
        END AS f
    FROM csv_records
),
checked AS (
    SELECT *, CASE
        WHEN f = ['id', 'query', 'product_title', 'product_description', 'median_relevance',
            'relevance_variance'] THEN 'header'
        WHEN f IS NULL THEN 'malformed'
        WHEN NOT regexp_full_match(f[1], '[0-9]+') OR try_cast(f[1] AS BIGINT) IS NULL THEN 'bad_id'
        WHEN f[5] NOT IN ('1', '2', '3', '4') THEN 'bad_rating'
        WHEN f[6] != '' AND NOT regexp_full_match(f[6], '[0-9]+(\.[0-9]+)?') THEN 'bad_variance'
        ELSE 'ok'
    END AS status
    FROM split
)
SELECT record_id, file_name, status, v[1]::BIGINT AS id, v[2] AS query, v[3] AS product_title,
    v[4] AS product_description, v[5]::INT AS median_relevance,
    nullif(v[6], '')::DOUBLE AS relevance_variance
FROM (SELECT *, if(status = 'ok', f, NULL) AS v FROM checked)

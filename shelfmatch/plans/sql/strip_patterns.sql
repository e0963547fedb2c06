SELECT id, texts[1] AS query, texts[2] AS product_title, texts[3] AS product_description
FROM (
    SELECT id, list_transform([query, product_title, product_description], lambda text:
        regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(text, '')),
            '[a-z0-9_.+-]+@[a-z0-9-]+\.[a-z0-9.-]+', '', 'g'),
            '(https?|ftp)://([-.\p{L}\p{N}_]|%[0-9a-f]{2})+', '', 'g'),
            '<[^>]*>', '', 'g'),
            '[ㄱ-ㅣ가-힣]|[^\P{Han}\x{9FC4}-\x{10FFFF}]', '', 'g')) AS texts
    FROM test_pairs
)

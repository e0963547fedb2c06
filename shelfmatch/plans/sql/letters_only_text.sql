SELECT id, texts[1] AS product_title, texts[2] AS product_description
FROM (
    SELECT id, list_transform([product_title, product_description], lambda text:
        ltrim(regexp_replace(lower(translate(coalesce(text, ''), '''’', '')), '[^a-z]+', ' ', 'g'))
    ) AS texts
    FROM test_pairs
)

WITH worded AS (
    SELECT DISTINCT id, query, product_title, median_relevance,
        list_transform([query, product_title], lambda text: list_filter(
            regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}_]+'),
            lambda token: NOT list_contains(stops, token))) AS wording
    FROM (SELECT *, (SELECT coalesce(list(word), []) FROM stop_words) AS stops FROM train_pairs)
)
SELECT id, query, product_title, median_relevance, count(*) OVER (PARTITION BY wording) AS n_ids
FROM worded
QUALIFY id = min(id) OVER (PARTITION BY wording)

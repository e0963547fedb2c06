WITH winners AS (
    SELECT *
    FROM judgment_feed
    WHERE median_relevance BETWEEN 1 AND 4 AND judged_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY judged_at DESC, feed_id DESC) = 1
)
SELECT id, query, product_title, product_description, median_relevance, relevance_variance,
    feed_id, make_timestamp(epoch_us(judged_at)) AS judged_at,
    if(id IN (SELECT id FROM train_pairs), 'updated', 'inserted') AS outcome
FROM winners
UNION ALL
SELECT DISTINCT *, NULL, NULL, 'kept' FROM train_pairs WHERE id NOT IN (SELECT id FROM winners)

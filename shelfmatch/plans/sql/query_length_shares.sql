SELECT n_words, count(*) AS n_queries,
    sum(count(*)) OVER (ORDER BY n_words) / sum(count(*)) OVER () AS cumulative_share
FROM (
    SELECT len(regexp_extract_all(query, '[^\p{Z}\t-\r\x85]+'))::INT AS n_words
    FROM (SELECT query FROM train_pairs UNION SELECT query FROM test_pairs)
    WHERE query IS NOT NULL
)
GROUP BY n_words

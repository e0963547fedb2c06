SELECT id, row_number() OVER (ORDER BY id) AS row_no,
    if(row_no <= 9 * count(*) OVER () // 10, 'train', 'dev') AS part
FROM (SELECT DISTINCT id FROM train_pairs)

-- Days before 24 -> train, day 24 -> test.
WITH kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY instance_id
                                     ORDER BY context_timestamp, context_page_id, is_trade NULLS LAST) AS rn
        FROM train_log) t
    WHERE rn = 1
)
SELECT instance_id, day, CASE WHEN day = 24 THEN 'test' ELSE 'train' END AS split
FROM (SELECT instance_id, CAST(day(epoch_ms(context_timestamp * 1000)) AS INTEGER) AS day FROM kept) d
WHERE day <= 24

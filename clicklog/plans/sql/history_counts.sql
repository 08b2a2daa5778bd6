-- Rows of the same user, item and shop on all earlier days, for days 19-25.
WITH stacked AS (
    SELECT *, 'train' AS source FROM train_log
    UNION ALL BY NAME
    SELECT *, CAST(NULL AS INTEGER) AS is_trade, 'test' AS source FROM test_log
), kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY instance_id
                                     ORDER BY CASE source WHEN 'train' THEN 0 ELSE 1 END,
                                              context_timestamp, context_page_id, is_trade NULLS LAST,
                                              -- remaining ties: the columns used below
                                              item_id NULLS LAST, user_id NULLS LAST, shop_id NULLS LAST) AS rn
        FROM stacked) t
    WHERE rn = 1
), d AS (
    SELECT instance_id, user_id, item_id, shop_id, CAST(day(epoch_ms(context_timestamp * 1000)) AS INTEGER) AS day
    FROM kept
)
SELECT a.instance_id,
       CASE WHEN a.day BETWEEN 19 AND 25 THEN (SELECT count(*) FROM d b WHERE b.user_id = a.user_id AND b.day < a.day) END AS user_cntx,
       CASE WHEN a.day BETWEEN 19 AND 25 THEN (SELECT count(*) FROM d b WHERE b.item_id = a.item_id AND b.day < a.day) END AS item_cntx,
       CASE WHEN a.day BETWEEN 19 AND 25 THEN (SELECT count(*) FROM d b WHERE b.shop_id = a.shop_id AND b.day < a.day) END AS shop_cntx
FROM d a

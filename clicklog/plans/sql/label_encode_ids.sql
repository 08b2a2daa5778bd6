-- Code of an id = number of distinct non-null values of its column smaller than it (both logs).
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
                                              item_id NULLS LAST, item_brand_id NULLS LAST, item_city_id NULLS LAST, user_id NULLS LAST, shop_id NULLS LAST) AS rn
        FROM stacked) t
    WHERE rn = 1
)
SELECT instance_id,
       CAST(CASE WHEN k.item_id IS NOT NULL THEN (SELECT count(DISTINCT k2.item_id) FROM kept k2 WHERE k2.item_id < k.item_id) END AS INTEGER) AS item_id_code,
       CAST(CASE WHEN k.item_brand_id IS NOT NULL THEN (SELECT count(DISTINCT k2.item_brand_id) FROM kept k2 WHERE k2.item_brand_id < k.item_brand_id) END AS INTEGER) AS item_brand_id_code,
       CAST(CASE WHEN k.item_city_id IS NOT NULL THEN (SELECT count(DISTINCT k2.item_city_id) FROM kept k2 WHERE k2.item_city_id < k.item_city_id) END AS INTEGER) AS item_city_id_code,
       CAST(CASE WHEN k.user_id IS NOT NULL THEN (SELECT count(DISTINCT k2.user_id) FROM kept k2 WHERE k2.user_id < k.user_id) END AS INTEGER) AS user_id_code,
       CAST(CASE WHEN k.shop_id IS NOT NULL THEN (SELECT count(DISTINCT k2.shop_id) FROM kept k2 WHERE k2.shop_id < k.shop_id) END AS INTEGER) AS shop_id_code,
       CAST(CASE WHEN k.context_page_id IS NOT NULL THEN (SELECT count(DISTINCT k2.context_page_id) FROM kept k2 WHERE k2.context_page_id < k.context_page_id) END AS INTEGER) AS context_page_id_code
FROM kept k

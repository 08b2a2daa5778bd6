WITH kept AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY instance_id ORDER BY context_timestamp, context_page_id NULLS LAST,
            is_trade NULLS LAST, item_id NULLS LAST, user_id NULLS LAST, shop_id NULLS LAST) AS copy
        FROM train_log
    ) WHERE copy = 1
), places AS (
    SELECT is_trade,
           ROW_NUMBER() OVER (PARTITION BY user_id, item_id ORDER BY context_timestamp, instance_id) AS item,
           ROW_NUMBER() OVER (PARTITION BY user_id, shop_id ORDER BY context_timestamp, instance_id) AS shop,
           ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY context_timestamp, instance_id) AS "any"
    FROM kept
), cells AS (
    SELECT * FROM places UNPIVOT (exposure FOR seen IN (item, shop, "any"))
)
SELECT seen, exposure, COUNT(*) AS impressions, COUNT(*) FILTER (is_trade = 1) AS purchases,
       COUNT(*) FILTER (is_trade = 1) / COUNT(*) AS conversion_rate
FROM cells GROUP BY seen, exposure

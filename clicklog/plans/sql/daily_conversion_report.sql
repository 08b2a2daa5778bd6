-- Per day: impressions, purchases, conversion rate, distinct users, items and shops.
WITH kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY instance_id
                                     ORDER BY context_timestamp, context_page_id, is_trade NULLS LAST,
                                              -- remaining ties: the columns used below
                                              item_id NULLS LAST, user_id NULLS LAST, shop_id NULLS LAST) AS rn
        FROM train_log) t
    WHERE rn = 1
)
SELECT CAST(day(epoch_ms(context_timestamp * 1000)) AS INTEGER) AS day, count(*) AS impressions,
       count(*) FILTER (WHERE is_trade = 1) AS purchases,
       count(*) FILTER (WHERE is_trade = 1) / count(*) AS conversion_rate,
       count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items, count(DISTINCT shop_id) AS shops
FROM kept GROUP BY 1

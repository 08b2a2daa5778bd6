WITH typed AS (
    SELECT is_trade, CAST((context_timestamp // 3600) % 24 AS INTEGER) AS hour, context_page_id, user_gender_id, user_age_level,
           user_occupation_id, user_star_level, item_price_level, item_sales_level, item_collected_level, item_pv_level,
           shop_review_num_level, shop_star_level
    FROM (SELECT DISTINCT * FROM train_log)
), cells AS (
    SELECT * FROM typed UNPIVOT INCLUDE NULLS (value FOR attribute IN (
        hour, context_page_id, user_gender_id, user_age_level, user_occupation_id, user_star_level, item_price_level,
        item_sales_level, item_collected_level, item_pv_level, shop_review_num_level, shop_star_level))
)
SELECT attribute, value, COUNT(*) AS impressions, COUNT(*) FILTER (is_trade = 1) AS purchases,
       COUNT(*) FILTER (is_trade = 1) / COUNT(*) AS conversion_rate
FROM cells GROUP BY attribute, value

-- Count per (level, city) divided by the rows of the price level (the original job's form).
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
                                              item_city_id NULLS LAST, item_price_level NULLS LAST, item_sales_level NULLS LAST, item_collected_level NULLS LAST, item_pv_level NULLS LAST) AS rn
        FROM stacked) t
    WHERE rn = 1
)
SELECT instance_id,
       CASE WHEN item_sales_level IS NOT NULL AND item_city_id IS NOT NULL AND item_price_level IS NOT NULL THEN count(*) OVER (PARTITION BY item_sales_level, item_city_id) END AS item_sales_level_price_cnt,
       CASE WHEN item_sales_level IS NOT NULL AND item_city_id IS NOT NULL AND item_price_level IS NOT NULL THEN count(*) OVER (PARTITION BY item_sales_level, item_city_id) / count(*) OVER (PARTITION BY item_price_level) END AS item_sales_level_price_prob,
       CASE WHEN item_collected_level IS NOT NULL AND item_city_id IS NOT NULL AND item_price_level IS NOT NULL THEN count(*) OVER (PARTITION BY item_collected_level, item_city_id) END AS item_collected_level_price_cnt,
       CASE WHEN item_collected_level IS NOT NULL AND item_city_id IS NOT NULL AND item_price_level IS NOT NULL THEN count(*) OVER (PARTITION BY item_collected_level, item_city_id) / count(*) OVER (PARTITION BY item_price_level) END AS item_collected_level_price_prob,
       CASE WHEN item_pv_level IS NOT NULL AND item_city_id IS NOT NULL AND item_price_level IS NOT NULL THEN count(*) OVER (PARTITION BY item_pv_level, item_city_id) END AS item_pv_level_price_cnt,
       CASE WHEN item_pv_level IS NOT NULL AND item_city_id IS NOT NULL AND item_price_level IS NOT NULL THEN count(*) OVER (PARTITION BY item_pv_level, item_city_id) / count(*) OVER (PARTITION BY item_price_level) END AS item_pv_level_price_prob
FROM kept

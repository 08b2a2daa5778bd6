-- Count and share of item attributes within item, brand, city, sales and collected groups.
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
                                              item_id NULLS LAST, item_brand_id NULLS LAST, item_city_id NULLS LAST, item_price_level NULLS LAST, item_sales_level NULLS LAST, item_collected_level NULLS LAST, item_pv_level NULLS LAST) AS rn
        FROM stacked) t
    WHERE rn = 1
)
SELECT instance_id,
       CASE WHEN item_brand_id IS NOT NULL AND item_id IS NOT NULL THEN count(*) OVER (PARTITION BY item_brand_id, item_id) END AS item_brand_id_item_cnt,
       CASE WHEN item_brand_id IS NOT NULL AND item_id IS NOT NULL THEN count(*) OVER (PARTITION BY item_brand_id, item_id) / count(*) OVER (PARTITION BY item_id) END AS item_brand_id_item_prob,
       CASE WHEN item_city_id IS NOT NULL AND item_id IS NOT NULL THEN count(*) OVER (PARTITION BY item_city_id, item_id) END AS item_city_id_item_cnt,
       CASE WHEN item_city_id IS NOT NULL AND item_id IS NOT NULL THEN count(*) OVER (PARTITION BY item_city_id, item_id) / count(*) OVER (PARTITION BY item_id) END AS item_city_id_item_prob,
       CASE WHEN item_price_level IS NOT NULL AND item_id IS NOT NULL THEN count(*) OVER (PARTITION BY item_price_level, item_id) END AS item_price_level_item_cnt,
       CASE WHEN item_price_level IS NOT NULL AND item_id IS NOT NULL THEN count(*) OVER (PARTITION BY item_price_level, item_id) / count(*) OVER (PARTITION BY item_id) END AS item_price_level_item_prob,
       CASE WHEN item_sales_level IS NOT NULL AND item_id IS NOT NULL THEN count(*) OVER (PARTITION BY item_sales_level, item_id) END AS item_sales_level_item_cnt,
       CASE WHEN item_sales_level IS NOT NULL AND item_id IS NOT NULL THEN count(*) OVER (PARTITION BY item_sales_level, item_id) / count(*) OVER (PARTITION BY item_id) END AS item_sales_level_item_prob,
       CASE WHEN item_collected_level IS NOT NULL AND item_id IS NOT NULL THEN count(*) OVER (PARTITION BY item_collected_level, item_id) END AS item_collected_level_item_cnt,
       CASE WHEN item_collected_level IS NOT NULL AND item_id IS NOT NULL THEN count(*) OVER (PARTITION BY item_collected_level, item_id) / count(*) OVER (PARTITION BY item_id) END AS item_collected_level_item_prob,
       CASE WHEN item_pv_level IS NOT NULL AND item_id IS NOT NULL THEN count(*) OVER (PARTITION BY item_pv_level, item_id) END AS item_pv_level_item_cnt,
       CASE WHEN item_pv_level IS NOT NULL AND item_id IS NOT NULL THEN count(*) OVER (PARTITION BY item_pv_level, item_id) / count(*) OVER (PARTITION BY item_id) END AS item_pv_level_item_prob,
       CASE WHEN item_city_id IS NOT NULL AND item_brand_id IS NOT NULL THEN count(*) OVER (PARTITION BY item_city_id, item_brand_id) END AS item_city_id_brand_cnt,
       CASE WHEN item_city_id IS NOT NULL AND item_brand_id IS NOT NULL THEN count(*) OVER (PARTITION BY item_city_id, item_brand_id) / count(*) OVER (PARTITION BY item_brand_id) END AS item_city_id_brand_prob,
       CASE WHEN item_price_level IS NOT NULL AND item_brand_id IS NOT NULL THEN count(*) OVER (PARTITION BY item_price_level, item_brand_id) END AS item_price_level_brand_cnt,
       CASE WHEN item_price_level IS NOT NULL AND item_brand_id IS NOT NULL THEN count(*) OVER (PARTITION BY item_price_level, item_brand_id) / count(*) OVER (PARTITION BY item_brand_id) END AS item_price_level_brand_prob,
       CASE WHEN item_sales_level IS NOT NULL AND item_brand_id IS NOT NULL THEN count(*) OVER (PARTITION BY item_sales_level, item_brand_id) END AS item_sales_level_brand_cnt,
       CASE WHEN item_sales_level IS NOT NULL AND item_brand_id IS NOT NULL THEN count(*) OVER (PARTITION BY item_sales_level, item_brand_id) / count(*) OVER (PARTITION BY item_brand_id) END AS item_sales_level_brand_prob,
       CASE WHEN item_collected_level IS NOT NULL AND item_brand_id IS NOT NULL THEN count(*) OVER (PARTITION BY item_collected_level, item_brand_id) END AS item_collected_level_brand_cnt,
       CASE WHEN item_collected_level IS NOT NULL AND item_brand_id IS NOT NULL THEN count(*) OVER (PARTITION BY item_collected_level, item_brand_id) / count(*) OVER (PARTITION BY item_brand_id) END AS item_collected_level_brand_prob,
       CASE WHEN item_pv_level IS NOT NULL AND item_brand_id IS NOT NULL THEN count(*) OVER (PARTITION BY item_pv_level, item_brand_id) END AS item_pv_level_brand_cnt,
       CASE WHEN item_pv_level IS NOT NULL AND item_brand_id IS NOT NULL THEN count(*) OVER (PARTITION BY item_pv_level, item_brand_id) / count(*) OVER (PARTITION BY item_brand_id) END AS item_pv_level_brand_prob,
       CASE WHEN item_price_level IS NOT NULL AND item_city_id IS NOT NULL THEN count(*) OVER (PARTITION BY item_price_level, item_city_id) END AS item_price_level_city_cnt,
       CASE WHEN item_price_level IS NOT NULL AND item_city_id IS NOT NULL THEN count(*) OVER (PARTITION BY item_price_level, item_city_id) / count(*) OVER (PARTITION BY item_city_id) END AS item_price_level_city_prob,
       CASE WHEN item_sales_level IS NOT NULL AND item_city_id IS NOT NULL THEN count(*) OVER (PARTITION BY item_sales_level, item_city_id) END AS item_sales_level_city_cnt,
       CASE WHEN item_sales_level IS NOT NULL AND item_city_id IS NOT NULL THEN count(*) OVER (PARTITION BY item_sales_level, item_city_id) / count(*) OVER (PARTITION BY item_city_id) END AS item_sales_level_city_prob,
       CASE WHEN item_collected_level IS NOT NULL AND item_city_id IS NOT NULL THEN count(*) OVER (PARTITION BY item_collected_level, item_city_id) END AS item_collected_level_city_cnt,
       CASE WHEN item_collected_level IS NOT NULL AND item_city_id IS NOT NULL THEN count(*) OVER (PARTITION BY item_collected_level, item_city_id) / count(*) OVER (PARTITION BY item_city_id) END AS item_collected_level_city_prob,
       CASE WHEN item_pv_level IS NOT NULL AND item_city_id IS NOT NULL THEN count(*) OVER (PARTITION BY item_pv_level, item_city_id) END AS item_pv_level_city_cnt,
       CASE WHEN item_pv_level IS NOT NULL AND item_city_id IS NOT NULL THEN count(*) OVER (PARTITION BY item_pv_level, item_city_id) / count(*) OVER (PARTITION BY item_city_id) END AS item_pv_level_city_prob,
       CASE WHEN item_collected_level IS NOT NULL AND item_sales_level IS NOT NULL THEN count(*) OVER (PARTITION BY item_collected_level, item_sales_level) END AS item_collected_level_salse_cnt,
       CASE WHEN item_collected_level IS NOT NULL AND item_sales_level IS NOT NULL THEN count(*) OVER (PARTITION BY item_collected_level, item_sales_level) / count(*) OVER (PARTITION BY item_sales_level) END AS item_collected_level_salse_prob,
       CASE WHEN item_pv_level IS NOT NULL AND item_sales_level IS NOT NULL THEN count(*) OVER (PARTITION BY item_pv_level, item_sales_level) END AS item_pv_level_salse_cnt,
       CASE WHEN item_pv_level IS NOT NULL AND item_sales_level IS NOT NULL THEN count(*) OVER (PARTITION BY item_pv_level, item_sales_level) / count(*) OVER (PARTITION BY item_sales_level) END AS item_pv_level_salse_prob,
       CASE WHEN item_pv_level IS NOT NULL AND item_collected_level IS NOT NULL THEN count(*) OVER (PARTITION BY item_pv_level, item_collected_level) END AS item_pv_level_coll_cnt,
       CASE WHEN item_pv_level IS NOT NULL AND item_collected_level IS NOT NULL THEN count(*) OVER (PARTITION BY item_pv_level, item_collected_level) / count(*) OVER (PARTITION BY item_collected_level) END AS item_pv_level_coll_prob
FROM kept

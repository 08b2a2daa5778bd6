-- Copies and distinct versions per impression id (all columns compared, null equal to null).
SELECT instance_id, CAST(sum(cnt) AS BIGINT) AS copies, count(*) AS versions, count(*) > 1 AS conflicting
FROM (SELECT instance_id, count(*) AS cnt FROM train_log
      GROUP BY instance_id, item_id, item_category_list, item_property_list, item_brand_id, item_city_id,
               item_price_level, item_sales_level, item_collected_level, item_pv_level, user_id,
               user_gender_id, user_age_level, user_occupation_id, user_star_level, context_id,
               context_timestamp, context_page_id, predict_category_property, shop_id,
               shop_review_num_level, shop_review_positive_rate, shop_star_level, shop_score_service,
               shop_score_delivery, shop_score_description, is_trade) v
GROUP BY instance_id

-- One row per impression id: smallest timestamp, then page, then label.
WITH kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY instance_id
                                     ORDER BY context_timestamp, context_page_id, is_trade NULLS LAST,
                                              -- remaining ties: every other column, so the pick is total
                                              item_id NULLS LAST, item_category_list NULLS LAST, item_property_list NULLS LAST, item_brand_id NULLS LAST, item_city_id NULLS LAST, item_price_level NULLS LAST, item_sales_level NULLS LAST, item_collected_level NULLS LAST, item_pv_level NULLS LAST, user_id NULLS LAST, user_gender_id NULLS LAST, user_age_level NULLS LAST, user_occupation_id NULLS LAST, user_star_level NULLS LAST, context_id NULLS LAST, context_timestamp NULLS LAST, context_page_id NULLS LAST, predict_category_property NULLS LAST, shop_id NULLS LAST, shop_review_num_level NULLS LAST, shop_review_positive_rate NULLS LAST, shop_star_level NULLS LAST, shop_score_service NULLS LAST, shop_score_delivery NULLS LAST, shop_score_description NULLS LAST, is_trade NULLS LAST) AS rn
        FROM train_log) t
    WHERE rn = 1
)
SELECT * FROM kept

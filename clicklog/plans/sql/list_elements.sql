-- Fixed list positions ('' past the end; null list reads as 'nan').
WITH kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY instance_id
                                     ORDER BY context_timestamp, context_page_id, is_trade NULLS LAST,
                                              -- remaining ties: the columns used below
                                              item_category_list NULLS LAST, item_property_list NULLS LAST, predict_category_property NULLS LAST) AS rn
        FROM train_log) t
    WHERE rn = 1
)
SELECT instance_id,
       coalesce(string_split(coalesce(item_category_list, 'nan'), ';')[2], '') AS cat_1,
       coalesce(string_split(coalesce(item_category_list, 'nan'), ';')[3], '') AS cat_2,
       coalesce(string_split(coalesce(item_property_list, 'nan'), ';')[1], '') AS prop_0,
       coalesce(string_split(coalesce(item_property_list, 'nan'), ';')[2], '') AS prop_1,
       coalesce(string_split(coalesce(item_property_list, 'nan'), ';')[3], '') AS prop_2,
       coalesce(string_split(coalesce(item_property_list, 'nan'), ';')[4], '') AS prop_3,
       coalesce(string_split(coalesce(item_property_list, 'nan'), ';')[5], '') AS prop_4,
       coalesce(string_split(coalesce(item_property_list, 'nan'), ';')[6], '') AS prop_5,
       coalesce(string_split(coalesce(item_property_list, 'nan'), ';')[7], '') AS prop_6,
       coalesce(string_split(coalesce(item_property_list, 'nan'), ';')[8], '') AS prop_7,
       coalesce(string_split(coalesce(item_property_list, 'nan'), ';')[9], '') AS prop_8,
       coalesce(string_split(coalesce(item_property_list, 'nan'), ';')[10], '') AS prop_9,
       coalesce(string_split(coalesce(predict_category_property, 'nan'), ';')[1], '') AS pred_0,
       coalesce(string_split(coalesce(predict_category_property, 'nan'), ';')[2], '') AS pred_1,
       coalesce(string_split(coalesce(predict_category_property, 'nan'), ';')[3], '') AS pred_2,
       coalesce(string_split(coalesce(predict_category_property, 'nan'), ';')[4], '') AS pred_3,
       coalesce(string_split(coalesce(predict_category_property, 'nan'), ';')[5], '') AS pred_4
FROM kept

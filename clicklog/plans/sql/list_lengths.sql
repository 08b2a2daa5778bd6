-- Pieces of each ';' list; null reads as 'nan'.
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
       CAST(len(string_split(coalesce(item_category_list, 'nan'), ';')) AS INTEGER) AS category_len,
       CAST(len(string_split(coalesce(item_property_list, 'nan'), ';')) AS INTEGER) AS property_len,
       CAST(len(string_split(coalesce(predict_category_property, 'nan'), ';')) AS INTEGER) AS predict_len
FROM kept

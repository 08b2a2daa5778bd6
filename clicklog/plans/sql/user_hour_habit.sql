-- Rows per user in four parts of the day.
WITH kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY instance_id
                                     ORDER BY context_timestamp, context_page_id, is_trade NULLS LAST,
                                              -- remaining ties: the columns used below
                                              user_id NULLS LAST) AS rn
        FROM train_log) t
    WHERE rn = 1
), t AS (
    SELECT user_id, hour(epoch_ms(context_timestamp * 1000)) AS h FROM kept
)
SELECT user_id,
       count(*) FILTER (WHERE h < 6) AS shop_habit_1,
       count(*) FILTER (WHERE h >= 6 AND h < 12) AS shop_habit_2,
       count(*) FILTER (WHERE h >= 12 AND h < 18) AS shop_habit_3,
       count(*) FILTER (WHERE h >= 18) AS shop_habit_4
FROM t GROUP BY user_id

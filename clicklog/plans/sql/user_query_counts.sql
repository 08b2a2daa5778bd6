-- Rows of the same user per day and per day and hour.
WITH kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY instance_id
                                     ORDER BY context_timestamp, context_page_id, is_trade NULLS LAST,
                                              -- remaining ties: the columns used below
                                              user_id NULLS LAST) AS rn
        FROM train_log) t
    WHERE rn = 1
), t AS (
    SELECT instance_id, user_id, day(epoch_ms(context_timestamp * 1000)) AS d,
           hour(epoch_ms(context_timestamp * 1000)) AS h FROM kept
)
SELECT instance_id,
       count(*) OVER (PARTITION BY user_id, d) AS user_query_day,
       count(*) OVER (PARTITION BY user_id, d, h) AS user_query_day_hour
FROM t

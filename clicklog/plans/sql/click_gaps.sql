-- Seconds since the previous and until the next row of the same user / item, in (time, id) order.
WITH kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY instance_id
                                     ORDER BY context_timestamp, context_page_id, is_trade NULLS LAST,
                                              -- remaining ties: the columns used below
                                              item_id NULLS LAST, user_id NULLS LAST) AS rn
        FROM train_log) t
    WHERE rn = 1
), g AS (
    SELECT instance_id, context_timestamp AS ts,
           lag(context_timestamp) OVER (PARTITION BY user_id ORDER BY context_timestamp, instance_id) AS up,
           lead(context_timestamp) OVER (PARTITION BY user_id ORDER BY context_timestamp, instance_id) AS un,
           lag(context_timestamp) OVER (PARTITION BY item_id ORDER BY context_timestamp, instance_id) AS ip,
           lead(context_timestamp) OVER (PARTITION BY item_id ORDER BY context_timestamp, instance_id) AS inx
    FROM kept
)
SELECT instance_id,
       coalesce(ts - up, -1) AS user_id_lasttime_diff,
       coalesce(ts - ip, -1) AS item_id_lasttime_diff,
       coalesce(un - ts, -1) AS user_id_nexttime_diff,
       coalesce(inx - ts, -1) AS item_id_nexttime_diff,
       coalesce(up - ts, -1) AS user_id_nexttime_diff_literal,
       coalesce(ip - ts, -1) AS item_id_nexttime_diff_literal
FROM g

-- Seconds from the first / to the last row of the day per group; item groups in (user, time, id) order.
WITH kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY instance_id
                                     ORDER BY context_timestamp, context_page_id, is_trade NULLS LAST,
                                              -- remaining ties: the columns used below
                                              item_id NULLS LAST, item_brand_id NULLS LAST, user_id NULLS LAST, shop_id NULLS LAST) AS rn
        FROM train_log) t
    WHERE rn = 1
), d AS (
    SELECT *, day(epoch_ms(context_timestamp * 1000)) AS day, context_timestamp AS ts FROM kept
), w AS (
    SELECT instance_id, ts,
           count(*) OVER (PARTITION BY user_id, day) AS un, min(ts) OVER (PARTITION BY user_id, day) AS umin,
           max(ts) OVER (PARTITION BY user_id, day) AS umax,
           count(*) OVER (PARTITION BY item_id, day) AS inn,
           first_value(ts) OVER (PARTITION BY item_id, day ORDER BY user_id, ts, instance_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS ifirst,
           last_value(ts) OVER (PARTITION BY item_id, day ORDER BY user_id, ts, instance_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS ilast,
           count(*) OVER (PARTITION BY item_brand_id, user_id, day) AS bn,
           min(ts) OVER (PARTITION BY item_brand_id, user_id, day) AS bmin,
           max(ts) OVER (PARTITION BY item_brand_id, user_id, day) AS bmax,
           count(*) OVER (PARTITION BY shop_id, user_id, day) AS sn,
           min(ts) OVER (PARTITION BY shop_id, user_id, day) AS smin,
           max(ts) OVER (PARTITION BY shop_id, user_id, day) AS smax
    FROM d
)
SELECT instance_id,
       CASE WHEN un > 1 THEN ts - umin ELSE -1 END AS u_day_diffTime_first,
       CASE WHEN un > 1 THEN umax - ts ELSE -1 END AS u_day_diffTime_last,
       CASE WHEN inn > 1 THEN ts - ifirst ELSE -1 END AS i_day_diffTime_first,
       CASE WHEN inn > 1 THEN ilast - ts ELSE -1 END AS i_day_diffTime_last,
       CASE WHEN bn > 1 THEN ts - bmin ELSE -1 END AS b_day_diffTime_first,
       CASE WHEN bn > 1 THEN bmax - ts ELSE -1 END AS b_day_diffTime_last,
       CASE WHEN sn > 1 THEN ts - smin ELSE -1 END AS s_day_diffTime_first,
       CASE WHEN sn > 1 THEN smax - ts ELSE -1 END AS s_day_diffTime_last
FROM w

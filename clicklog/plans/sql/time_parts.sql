-- UTC date-time text, day, hour and two hour buckets.
WITH kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY instance_id
                                     ORDER BY context_timestamp, context_page_id, is_trade NULLS LAST) AS rn
        FROM train_log) t
    WHERE rn = 1
), t AS (
    SELECT instance_id, epoch_ms(context_timestamp * 1000) AS ts FROM kept
)
SELECT instance_id,
       strftime(ts, '%Y-%m-%d %H:%M:%S') AS realtime,
       CAST(day(ts) AS INTEGER) AS day,
       CAST(hour(ts) AS INTEGER) AS hour,
       CASE WHEN hour(ts) < 6 THEN 1 WHEN hour(ts) < 12 THEN 2 WHEN hour(ts) < 18 THEN 3 ELSE 4 END AS hour_map,
       CASE WHEN hour(ts) IN (0, 3, 6, 21, 22, 23) THEN 1
            WHEN hour(ts) IN (1, 4, 13, 15, 16, 17) THEN 2
            WHEN hour(ts) IN (5, 7, 14, 18, 19, 20) THEN 3
            WHEN hour(ts) IN (8, 9, 10, 11, 12) THEN 4 END AS hour_bucket_cv
FROM t

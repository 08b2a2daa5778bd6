-- Rows, mean score and purchase rate per run and fixed score band.
WITH kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY instance_id
                                     ORDER BY context_timestamp, context_page_id, is_trade NULLS LAST) AS rn
        FROM train_log) t
    WHERE rn = 1
), labels AS (
    SELECT instance_id, is_trade AS y FROM kept WHERE day(epoch_ms(context_timestamp * 1000)) = 24
), scored AS (
    SELECT run_id, y, predicted_score AS s FROM submissions JOIN labels USING (instance_id)
    WHERE predicted_score IS NOT NULL AND NOT isnan(predicted_score) AND predicted_score BETWEEN 0 AND 1
)
SELECT run_id, CAST(least(floor(10 * s), 9) + 1 AS INTEGER) AS band, count(*) AS rows, avg(s) AS mean_score,
       avg(CASE WHEN y = 1 THEN 1.0 ELSE 0.0 END) AS purchase_rate
FROM scored GROUP BY ALL

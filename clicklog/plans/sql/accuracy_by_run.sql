-- Share of scored day-24 rows whose 0.5-thresholded score equals the label, per run.
WITH kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY instance_id
                                     ORDER BY context_timestamp, context_page_id, is_trade NULLS LAST) AS rn
        FROM train_log) t
    WHERE rn = 1
), labels AS (
    SELECT instance_id, is_trade AS y FROM kept WHERE day(epoch_ms(context_timestamp * 1000)) = 24
)
SELECT run_id, count(*) AS rows,
       avg(CASE WHEN (CASE WHEN predicted_score >= 0.5 THEN 1 ELSE 0 END) = y THEN 1.0 ELSE 0.0 END) AS accuracy
FROM submissions JOIN labels USING (instance_id) WHERE predicted_score IS NOT NULL GROUP BY run_id

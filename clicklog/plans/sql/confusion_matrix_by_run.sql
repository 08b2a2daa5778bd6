-- Actual against thresholded prediction, all four cells per run.
WITH kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY instance_id
                                     ORDER BY context_timestamp, context_page_id, is_trade NULLS LAST) AS rn
        FROM train_log) t
    WHERE rn = 1
), labels AS (
    SELECT instance_id, is_trade AS y FROM kept WHERE day(epoch_ms(context_timestamp * 1000)) = 24
), scored AS (
    SELECT run_id, y, CASE WHEN predicted_score >= 0.5 THEN 1 ELSE 0 END AS p
    FROM submissions JOIN labels USING (instance_id) WHERE predicted_score IS NOT NULL
), cells AS (
    SELECT r.run_id, a.actual, b.predicted
    FROM (SELECT DISTINCT run_id FROM scored) r, (VALUES (0), (1)) a(actual), (VALUES (0), (1)) b(predicted)
)
SELECT c.run_id, c.actual, c.predicted,
       (SELECT count(*) FROM scored s WHERE s.run_id = c.run_id AND s.y = c.actual AND s.p = c.predicted) AS rows
FROM cells c

-- Log-loss per run on the day-24 labels (p clipped to [1e-15, 1 - 1e-15]).
WITH kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY instance_id
                                     ORDER BY context_timestamp, context_page_id, is_trade NULLS LAST) AS rn
        FROM train_log) t
    WHERE rn = 1
), labels AS (
    SELECT instance_id, is_trade AS y FROM kept WHERE day(epoch_ms(context_timestamp * 1000)) = 24
), scored AS (
    SELECT s.run_id, l.y, least(greatest(s.predicted_score, 1e-15), 1 - 1e-15) AS p
    FROM submissions s JOIN labels l USING (instance_id) WHERE s.predicted_score IS NOT NULL
)
SELECT run_id, count(*) AS rows, avg(-(y * ln(p) + (1 - y) * ln(1 - p))) AS log_loss FROM scored GROUP BY run_id

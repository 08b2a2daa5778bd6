-- AUC per run by brute force over all (positive, negative) pairs, ties counting one half.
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
    WHERE predicted_score IS NOT NULL
), counts AS (
    SELECT run_id, count(*) FILTER (WHERE y = 1) AS positives, count(*) FILTER (WHERE y = 0) AS negatives
    FROM scored GROUP BY run_id
), pairs AS (
    SELECT p.run_id, sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0.0 END) AS won
    FROM scored p JOIN scored n ON p.run_id = n.run_id AND p.y = 1 AND n.y = 0
    GROUP BY p.run_id
)
SELECT c.run_id, c.positives, c.negatives,
       CASE WHEN c.positives > 0 AND c.negatives > 0 THEN pr.won / (c.positives * c.negatives) END AS auc
FROM counts c LEFT JOIN pairs pr USING (run_id)

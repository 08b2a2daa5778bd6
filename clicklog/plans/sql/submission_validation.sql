-- Per run: rows, distinct ids, repeats, unknown and missing ids, null and out-of-range scores.
WITH expected AS (
    SELECT instance_id FROM test_log
    UNION SELECT instance_id FROM train_log WHERE day(epoch_ms(context_timestamp * 1000)) = 24
), per_id AS (
    SELECT run_id, instance_id, count(*) AS n, max(CASE WHEN predicted_score IS NOT NULL THEN 1 ELSE 0 END) AS scored
    FROM submissions GROUP BY ALL
)
SELECT r.run_id,
       (SELECT count(*) FROM submissions s WHERE s.run_id = r.run_id) AS rows,
       (SELECT count(*) FROM per_id p WHERE p.run_id = r.run_id) AS distinct_ids,
       (SELECT count(*) FROM per_id p WHERE p.run_id = r.run_id AND p.n >= 2) AS repeated_ids,
       (SELECT count(*) FROM per_id p WHERE p.run_id = r.run_id AND p.instance_id NOT IN (SELECT instance_id FROM expected)) AS unknown_ids,
       (SELECT count(*) FROM expected e WHERE NOT EXISTS (
            SELECT 1 FROM per_id p WHERE p.run_id = r.run_id AND p.instance_id = e.instance_id AND p.scored = 1)) AS missing_ids,
       (SELECT count(*) FROM submissions s WHERE s.run_id = r.run_id AND s.predicted_score IS NULL) AS null_scores,
       (SELECT count(*) FROM submissions s WHERE s.run_id = r.run_id AND s.predicted_score IS NOT NULL
            AND (isnan(s.predicted_score) OR s.predicted_score < 0 OR s.predicted_score > 1)) AS out_of_range
FROM (SELECT DISTINCT run_id FROM submissions) r

-- Every run x requested test id: the largest non-null score of the run for the id, else 0.
SELECT r.run_id, q.instance_id,
       coalesce((SELECT max(s.predicted_score) FROM submissions s
                 WHERE s.run_id = r.run_id AND s.instance_id = q.instance_id), 0.0) AS predicted_score
FROM (SELECT DISTINCT run_id FROM submissions) r, (SELECT DISTINCT instance_id FROM test_log) q

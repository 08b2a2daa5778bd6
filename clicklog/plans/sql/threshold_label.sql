-- 0/1 prediction at 0.5; null or NaN scores give null.
SELECT run_id, instance_id, predicted_score,
       CASE WHEN predicted_score IS NULL OR isnan(predicted_score) THEN NULL
            WHEN predicted_score >= 0.5 THEN 1 ELSE 0 END AS predicted_label
FROM submissions

-- Age and salary standardised with the mean and population deviation of the distinct rows.
WITH s AS (SELECT DISTINCT * FROM ad_survey),
stats AS (SELECT avg(age) AS ma, stddev_pop(age) AS sa, avg(estimated_salary) AS ms,
                 stddev_pop(estimated_salary) AS ss FROM s)
SELECT respondent_id,
       CASE WHEN sa > 0 THEN (age - ma) / sa END AS age_z,
       CASE WHEN ss > 0 THEN (estimated_salary - ms) / ss END AS salary_z,
       purchased
FROM s, stats

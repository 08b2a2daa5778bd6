-- Count and share of user codes within user, gender, age and occupation groups.
WITH stacked AS (
    SELECT *, 'train' AS source FROM train_log
    UNION ALL BY NAME
    SELECT *, CAST(NULL AS INTEGER) AS is_trade, 'test' AS source FROM test_log
), kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY instance_id
                                     ORDER BY CASE source WHEN 'train' THEN 0 ELSE 1 END,
                                              context_timestamp, context_page_id, is_trade NULLS LAST,
                                              -- remaining ties: the columns used below
                                              user_id NULLS LAST, user_gender_id NULLS LAST, user_age_level NULLS LAST, user_occupation_id NULLS LAST, user_star_level NULLS LAST) AS rn
        FROM stacked) t
    WHERE rn = 1
)
SELECT instance_id,
       CASE WHEN user_gender_id IS NOT NULL AND user_id IS NOT NULL THEN count(*) OVER (PARTITION BY user_gender_id, user_id) END AS user_gender_id_user_cnt,
       CASE WHEN user_gender_id IS NOT NULL AND user_id IS NOT NULL THEN count(*) OVER (PARTITION BY user_gender_id, user_id) / count(*) OVER (PARTITION BY user_id) END AS user_gender_id_user_prob,
       CASE WHEN user_age_level IS NOT NULL AND user_id IS NOT NULL THEN count(*) OVER (PARTITION BY user_age_level, user_id) END AS user_age_level_user_cnt,
       CASE WHEN user_age_level IS NOT NULL AND user_id IS NOT NULL THEN count(*) OVER (PARTITION BY user_age_level, user_id) / count(*) OVER (PARTITION BY user_id) END AS user_age_level_user_prob,
       CASE WHEN user_occupation_id IS NOT NULL AND user_id IS NOT NULL THEN count(*) OVER (PARTITION BY user_occupation_id, user_id) END AS user_occupation_id_user_cnt,
       CASE WHEN user_occupation_id IS NOT NULL AND user_id IS NOT NULL THEN count(*) OVER (PARTITION BY user_occupation_id, user_id) / count(*) OVER (PARTITION BY user_id) END AS user_occupation_id_user_prob,
       CASE WHEN user_star_level IS NOT NULL AND user_id IS NOT NULL THEN count(*) OVER (PARTITION BY user_star_level, user_id) END AS user_star_level_user_cnt,
       CASE WHEN user_star_level IS NOT NULL AND user_id IS NOT NULL THEN count(*) OVER (PARTITION BY user_star_level, user_id) / count(*) OVER (PARTITION BY user_id) END AS user_star_level_user_prob,
       CASE WHEN user_age_level IS NOT NULL AND user_gender_id IS NOT NULL THEN count(*) OVER (PARTITION BY user_age_level, user_gender_id) END AS user_age_level_user_gender_cnt,
       CASE WHEN user_age_level IS NOT NULL AND user_gender_id IS NOT NULL THEN count(*) OVER (PARTITION BY user_age_level, user_gender_id) / count(*) OVER (PARTITION BY user_gender_id) END AS user_age_level_user_gender_prob,
       CASE WHEN user_occupation_id IS NOT NULL AND user_gender_id IS NOT NULL THEN count(*) OVER (PARTITION BY user_occupation_id, user_gender_id) END AS user_occupation_id_user_gender_cnt,
       CASE WHEN user_occupation_id IS NOT NULL AND user_gender_id IS NOT NULL THEN count(*) OVER (PARTITION BY user_occupation_id, user_gender_id) / count(*) OVER (PARTITION BY user_gender_id) END AS user_occupation_id_user_gender_prob,
       CASE WHEN user_star_level IS NOT NULL AND user_gender_id IS NOT NULL THEN count(*) OVER (PARTITION BY user_star_level, user_gender_id) END AS user_star_level_user_gender_cnt,
       CASE WHEN user_star_level IS NOT NULL AND user_gender_id IS NOT NULL THEN count(*) OVER (PARTITION BY user_star_level, user_gender_id) / count(*) OVER (PARTITION BY user_gender_id) END AS user_star_level_user_gender_prob,
       CASE WHEN user_occupation_id IS NOT NULL AND user_age_level IS NOT NULL THEN count(*) OVER (PARTITION BY user_occupation_id, user_age_level) END AS user_occupation_id_user_age_cnt,
       CASE WHEN user_occupation_id IS NOT NULL AND user_age_level IS NOT NULL THEN count(*) OVER (PARTITION BY user_occupation_id, user_age_level) / count(*) OVER (PARTITION BY user_age_level) END AS user_occupation_id_user_age_prob,
       CASE WHEN user_star_level IS NOT NULL AND user_age_level IS NOT NULL THEN count(*) OVER (PARTITION BY user_star_level, user_age_level) END AS user_star_level_user_age_cnt,
       CASE WHEN user_star_level IS NOT NULL AND user_age_level IS NOT NULL THEN count(*) OVER (PARTITION BY user_star_level, user_age_level) / count(*) OVER (PARTITION BY user_age_level) END AS user_star_level_user_age_prob,
       CASE WHEN user_star_level IS NOT NULL AND user_occupation_id IS NOT NULL THEN count(*) OVER (PARTITION BY user_star_level, user_occupation_id) END AS user_star_level_user_occ_cnt,
       CASE WHEN user_star_level IS NOT NULL AND user_occupation_id IS NOT NULL THEN count(*) OVER (PARTITION BY user_star_level, user_occupation_id) / count(*) OVER (PARTITION BY user_occupation_id) END AS user_star_level_user_occ_prob
FROM kept

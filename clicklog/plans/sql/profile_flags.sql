-- Two-valued profile flags; null takes the 'else' value.
WITH kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY instance_id
                                     ORDER BY context_timestamp, context_page_id, is_trade NULLS LAST,
                                              -- remaining ties: the columns used below
                                              user_gender_id NULLS LAST, user_age_level NULLS LAST, user_occupation_id NULLS LAST, user_star_level NULLS LAST, shop_score_delivery NULLS LAST) AS rn
        FROM train_log) t
    WHERE rn = 1
)
SELECT instance_id,
       CASE WHEN context_page_id IN (4001, 4002, 4003, 4004, 4007) THEN 1 ELSE 2 END AS context_page0,
       CASE WHEN user_gender_id = -1 THEN 1 ELSE 2 END AS gender0,
       CASE WHEN user_age_level IN (1004, 1005, 1006, 1007) THEN 1 ELSE 2 END AS age0,
       CASE WHEN user_occupation_id IN (-1, 2003) THEN 1 ELSE 2 END AS occupation0,
       CASE WHEN user_star_level IN (-1, 3000, 3001) THEN 1 ELSE 2 END AS star0,
       CASE WHEN shop_score_delivery BETWEEN 0.96E0 AND 0.98E0 THEN 0 ELSE 1 END AS shop_score_delivery0
FROM kept

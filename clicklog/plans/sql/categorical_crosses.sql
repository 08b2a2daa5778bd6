-- Digit-concatenation crosses; user codes map -1 to 0 first.
WITH kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY instance_id
                                     ORDER BY context_timestamp, context_page_id, is_trade NULLS LAST,
                                              -- remaining ties: the columns used below
                                              item_price_level NULLS LAST, item_sales_level NULLS LAST, item_collected_level NULLS LAST, user_gender_id NULLS LAST, user_age_level NULLS LAST, user_occupation_id NULLS LAST, user_star_level NULLS LAST) AS rn
        FROM train_log) t
    WHERE rn = 1
), coded AS (
    SELECT instance_id, item_sales_level AS s, item_price_level AS p, item_collected_level AS c,
           CASE WHEN user_gender_id = -1 THEN 0 ELSE user_gender_id END AS g,
           CASE WHEN user_age_level = -1 THEN 0 ELSE user_age_level END AS a,
           CASE WHEN user_occupation_id = -1 THEN 0 ELSE user_occupation_id END AS o,
           CASE WHEN user_star_level = -1 THEN 0 ELSE user_star_level END AS st
    FROM kept
)
SELECT instance_id,
       TRY_CAST(CAST(s AS VARCHAR) || CAST(p AS VARCHAR) AS BIGINT) AS sale_price,
       TRY_CAST(CAST(s AS VARCHAR) || CAST(c AS VARCHAR) AS BIGINT) AS sale_collect,
       TRY_CAST(CAST(p AS VARCHAR) || CAST(c AS VARCHAR) AS BIGINT) AS price_collect,
       TRY_CAST(CAST(g AS VARCHAR) || CAST(a AS VARCHAR) AS BIGINT) AS gender_age,
       TRY_CAST(CAST(g AS VARCHAR) || CAST(o AS VARCHAR) AS BIGINT) AS gender_occ,
       TRY_CAST(CAST(g AS VARCHAR) || CAST(st AS VARCHAR) AS BIGINT) AS gender_star
FROM coded

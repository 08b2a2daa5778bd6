-- Shop score bands folded to three levels, after dropping rows with a -1 score or rate.
-- bin(x) = i + 1 for the smallest i with e(i-1) <= x <= e(i), e(i) = base + step * i in doubles.
WITH kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY instance_id
                                     ORDER BY context_timestamp, context_page_id, is_trade NULLS LAST,
                                              -- remaining ties: the columns used below
                                              shop_review_positive_rate NULLS LAST, shop_score_service NULLS LAST, shop_score_delivery NULLS LAST, shop_score_description NULLS LAST) AS rn
        FROM train_log) t
    WHERE rn = 1
),
kept_scores AS (
    SELECT * FROM kept
    WHERE coalesce(shop_score_delivery <> -1, true) AND coalesce(shop_score_service <> -1, true)
      AND coalesce(shop_score_description <> -1, true) AND coalesce(shop_review_positive_rate <> -1, true)
),
bins AS (
    SELECT instance_id,
        (SELECT min(i) + 1 FROM range(1, 20) r(i)
         WHERE shop_score_delivery * 5.0::DOUBLE >= 4.1::DOUBLE + 0.1::DOUBLE * (i - 1)::DOUBLE
           AND shop_score_delivery * 5.0::DOUBLE <= 4.1::DOUBLE + 0.1::DOUBLE * i::DOUBLE) AS delivery_bin,
        (SELECT min(i) + 1 FROM range(1, 20) r(i)
         WHERE shop_score_service * 5.0::DOUBLE >= 3.93::DOUBLE + 0.1::DOUBLE * (i - 1)::DOUBLE
           AND shop_score_service * 5.0::DOUBLE <= 3.93::DOUBLE + 0.1::DOUBLE * i::DOUBLE) AS service_bin,
        (SELECT min(i) + 1 FROM range(1, 30) r(i)
         WHERE shop_score_description * 5.0::DOUBLE >= 3.93::DOUBLE + 0.1::DOUBLE * (i - 1)::DOUBLE
           AND shop_score_description * 5.0::DOUBLE <= 3.93::DOUBLE + 0.1::DOUBLE * i::DOUBLE) AS description_bin,
        (SELECT min(i) + 1 FROM range(1, 30) r(i)
         WHERE shop_review_positive_rate >= 0.714::DOUBLE + 0.02::DOUBLE * (i - 1)::DOUBLE
           AND shop_review_positive_rate <= 0.714::DOUBLE + 0.02::DOUBLE * i::DOUBLE) AS review_bin
    FROM kept_scores
),
levels AS (
    SELECT instance_id,
        CASE WHEN delivery_bin BETWEEN 2 AND 4 THEN 1 WHEN delivery_bin BETWEEN 5 AND 7 THEN 2 ELSE 3 END AS delivery_level,
        CASE WHEN service_bin BETWEEN 2 AND 7 THEN 1 WHEN service_bin BETWEEN 8 AND 9 THEN 2 ELSE 3 END AS service_level,
        CASE WHEN description_bin BETWEEN 2 AND 8 THEN 1 WHEN description_bin BETWEEN 9 AND 10 THEN 2 ELSE 3 END AS description_level,
        CASE WHEN review_bin BETWEEN 2 AND 12 THEN 1 WHEN review_bin BETWEEN 13 AND 15 THEN 2 ELSE 3 END AS review_level
    FROM bins
)
SELECT instance_id, delivery_level, service_level, description_level, review_level,
       CASE WHEN delivery_level = 3 AND service_level = 3 AND description_level = 3 AND review_level = 3 THEN 1 ELSE 0 END AS normal_shop
FROM levels

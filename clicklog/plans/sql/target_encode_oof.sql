-- Out-of-fold smoothed no-purchase rate of four ids; folds = ntile(5) per label class by instance_id.
WITH kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY instance_id
                                     ORDER BY context_timestamp, context_page_id, is_trade NULLS LAST,
                                              -- remaining ties: the columns used below
                                              item_id NULLS LAST, item_brand_id NULLS LAST, item_city_id NULLS LAST, shop_id NULLS LAST) AS rn
        FROM train_log) t
    WHERE rn = 1
), f AS (
    SELECT *, ntile(5) OVER (PARTITION BY is_trade ORDER BY instance_id) AS fold,
           CASE WHEN is_trade = 0 THEN 1.0 ELSE 0.0 END AS t
    FROM kept
), priors AS (
    SELECT fo.fold, (SELECT avg(t) FROM f WHERE f.fold <> fo.fold) AS prior FROM (SELECT DISTINCT fold FROM f) fo
), long AS (
    SELECT instance_id, fold, t, 'item_id' AS var, CAST(item_id AS VARCHAR) AS val FROM f
    UNION ALL SELECT instance_id, fold, t, 'item_brand_id', CAST(item_brand_id AS VARCHAR) FROM f
    UNION ALL SELECT instance_id, fold, t, 'item_city_id', CAST(item_city_id AS VARCHAR) FROM f
    UNION ALL SELECT instance_id, fold, t, 'shop_id', CAST(shop_id AS VARCHAR) FROM f
), coded AS (
    SELECT a.instance_id, a.fold, a.var, p.prior,
           (SELECT count(*) FROM long b WHERE b.var = a.var AND b.val = a.val AND b.fold <> a.fold) AS n,
           (SELECT avg(b.t) FROM long b WHERE b.var = a.var AND b.val = a.val AND b.fold <> a.fold) AS m
    FROM long a JOIN priors p ON p.fold = a.fold
), codes AS (
    SELECT instance_id, fold, var,
           CASE WHEN n > 0 THEN (1.0 / (1.0 + exp(n - 2.0))) * prior + (1.0 - 1.0 / (1.0 + exp(n - 2.0))) * m
                ELSE prior END AS code
    FROM coded
)
SELECT instance_id, CAST(fold AS INTEGER) AS fold,
       max(code) FILTER (WHERE var = 'item_id') AS item_id_pred_0,
       max(code) FILTER (WHERE var = 'item_brand_id') AS item_brand_id_pred_0,
       max(code) FILTER (WHERE var = 'item_city_id') AS item_city_id_pred_0,
       max(code) FILTER (WHERE var = 'shop_id') AS shop_id_pred_0
FROM codes GROUP BY instance_id, fold

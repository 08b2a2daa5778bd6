"""Count and share features over key families.

For a family key K with tag t and a column c:

* ``<c>_<t>_cnt``  = rows having the row's values of both c and K,
* ``<c>_<t>_prob`` = that count / rows having the row's K,

both null when c or K is null in the row.  The families are data (a table of
arguments), not code.

Plan: all pairs are handled in one long frame (see :func:`count_ratio`), so
the number of stages does not grow with the number of pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklog.operators.joins import BROADCAST_ROWS
from clicklog.session import stored
from clicklog.schema import KEY

ITEM_ATTRS = ("item_id", "item_brand_id", "item_city_id", "item_price_level",
              "item_sales_level", "item_collected_level", "item_pv_level")
SHOP_ATTRS = ("shop_id", "shop_review_num_level", "shop_star_level")
USER_KEYS = (("user_id", "user"), ("user_gender_id", "user_gender"),
             ("user_age_level", "user_age"), ("user_occupation_id", "user_occ"))


@dataclass(frozen=True)
class CountFamily:
    """Count/share features of ``columns`` within groups of ``key``.

    ``numerator_key`` replaces K in the numerator only (the literal price form
    counts per (c, item_city_id) but divides by the per-price count).
    """
    key: str
    tag: str
    columns: tuple[str, ...]
    numerator_key: str | None = None

    def names(self, c: str) -> tuple[str, str]:
        return f"{c}_{self.tag}_cnt", f"{c}_{self.tag}_prob"


ITEM_FAMILIES = [
    CountFamily("item_id", "item", ("item_brand_id", "item_city_id", "item_price_level",
                                    "item_sales_level", "item_collected_level", "item_pv_level")),
    CountFamily("item_brand_id", "brand", ("item_city_id", "item_price_level", "item_sales_level",
                                           "item_collected_level", "item_pv_level")),
    CountFamily("item_city_id", "city", ("item_price_level", "item_sales_level",
                                         "item_collected_level", "item_pv_level")),
    CountFamily("item_sales_level", "salse", ("item_collected_level", "item_pv_level")),
    CountFamily("item_collected_level", "coll", ("item_pv_level",)),
]
PRICE_LEVELS = ("item_sales_level", "item_collected_level", "item_pv_level")
PRICE_FAMILY_LITERAL = [CountFamily("item_price_level", "price", PRICE_LEVELS, numerator_key="item_city_id")]
PRICE_FAMILY = [CountFamily("item_price_level", "price", PRICE_LEVELS)]
USER_PROFILE_FAMILIES = [
    CountFamily("user_id", "user", ("user_gender_id", "user_age_level", "user_occupation_id", "user_star_level")),
    CountFamily("user_gender_id", "user_gender", ("user_age_level", "user_occupation_id", "user_star_level")),
    CountFamily("user_age_level", "user_age", ("user_occupation_id", "user_star_level")),
    CountFamily("user_occupation_id", "user_occ", ("user_star_level",)),
]
USER_ITEM_FAMILIES = [CountFamily(k, t, ITEM_ATTRS) for k, t in USER_KEYS]
USER_SHOP_FAMILIES = [CountFamily(k, t, SHOP_ATTRS) for k, t in USER_KEYS]
SHOP_ITEM_FAMILIES = [CountFamily("shop_id", "shop", ITEM_ATTRS),
                      CountFamily("shop_review_num_level", "shop_rev", ITEM_ATTRS)]

# All 20 families of the wide feature table (85 pairs, 170 columns).
ALL_FAMILIES = (ITEM_FAMILIES + PRICE_FAMILY_LITERAL + USER_PROFILE_FAMILIES + USER_ITEM_FAMILIES
                + USER_SHOP_FAMILIES + SHOP_ITEM_FAMILIES)


def feature_names(families: list[CountFamily]) -> list[str]:
    out = []
    for fam in families:
        for c in fam.columns:
            out.extend(fam.names(c))
    return out


def count_ratio(df: DataFrame, families: list[CountFamily], key: str = KEY,
                broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``key`` plus the cnt/prob columns of ``families``, one output row per input row.

    ``key`` must be unique in ``df``; counts are rows of ``df``.

    Plan (a fixed number of stages for any number of pairs):

    1. unpivot every row into one long row per pair: (key, pair, c, numerator K, K);
    2. count rows per (pair, values) in one pass -- partial aggregation combines
       hot groups map-side -- and derive the numerator and denominator tables
       from it; all three are written to the work folder, which also
       sizes them exactly;
    3. join the long rows to them: the smallest tables, ``broadcast_rows`` rows in
       all, are broadcast (no shuffle of the long rows), the rest shuffle-join
       (adaptive execution splits skewed partitions).  Numerators and denominators
       are sized apart, so a few large groups are never the keys of a shuffle;
    4. pivot each group of pairs back to one row per key and join the parts
       on the key.  The rows are partitioned by key before they are unpivoted, and
       the broadcast part keeps that, so its pivot adds no exchange; only the long
       rows of the large pairs are shuffled.
    """
    pairs = [(fam, c) for fam in families for c in fam.columns]
    cells = [F.struct(F.lit(i).alias("_pair"), F.col(c).cast("bigint").alias("_c"),
                      F.col(fam.numerator_key or fam.key).cast("bigint").alias("_nk"),
                      F.col(fam.key).cast("bigint").alias("_dk"))
             for i, (fam, c) in enumerate(pairs)]
    # Narrow rows move to their key's partition, so that gathering the much wider features there moves nothing.
    used = dict.fromkeys([c for fam, c in pairs] + [k for fam, _ in pairs for k in (fam.key, fam.numerator_key) if k])
    placed = df.select(key, *[c for c in used if c != key]).repartition(F.col(key))
    long = placed.select(key, F.explode(F.array(*cells)).alias("_cell")).select(key, "_cell.*")

    # One pass over the input: counts per (pair, c, numerator key, key); the
    # numerator and denominator tables are re-aggregations of it.
    stats = stored(long.groupBy("_pair", "_c", "_nk", "_dk").agg(F.count(F.lit(1)).alias("_n")), "value_counts")
    num = stored(stats.where(F.col("_c").isNotNull() & F.col("_nk").isNotNull())
                           .groupBy("_pair", "_c", "_nk").agg(F.sum("_n").alias("_cnt")), "value_counts")
    den = stored(stats.where(F.col("_dk").isNotNull())
                           .groupBy("_pair", "_dk").agg(F.sum("_n").alias("_den")), "value_counts")

    def shuffled(table: DataFrame) -> set[int]:
        """Pairs beyond ``broadcast_rows`` in all, counted from the smallest table on."""
        rows, out = 0, set()
        for r in sorted(table.groupBy("_pair").count().collect(), key=lambda r: r["count"]):
            rows += r["count"]
            if rows > broadcast_rows:
                out.add(r["_pair"])
        return out

    large_num, large_den = shuffled(num), shuffled(den)
    groups: dict[tuple[bool, bool], list[int]] = {}
    for i in range(len(pairs)):
        groups.setdefault((i in large_num, i in large_den), []).append(i)

    def attach(ids: list[int], shuffle_num: bool, shuffle_den: bool) -> DataFrame:
        part = long.where(F.col("_pair").isin(ids))
        n_side = num.where(F.col("_pair").isin(ids))
        d_side = den.where(F.col("_pair").isin(ids))
        return (part.join(n_side if shuffle_num else F.broadcast(n_side), ["_pair", "_c", "_nk"], "left")
                    .join(d_side if shuffle_den else F.broadcast(d_side), ["_pair", "_dk"], "left"))

    def pivot(ids: list[int], shuffle_num: bool, shuffle_den: bool) -> DataFrame:
        joined = attach(ids, shuffle_num, shuffle_den)
        cnt = F.when(F.col("_den").isNotNull(), F.col("_cnt"))
        joined = joined.select(key, "_pair", cnt.alias("_cnt"), (cnt / F.col("_den")).alias("_prob"))
        aggs = []
        for i in ids:
            fam, c = pairs[i]
            cnt_name, prob_name = fam.names(c)
            aggs.append(F.max(F.when(F.col("_pair") == i, F.col("_cnt"))).cast("bigint").alias(cnt_name))
            aggs.append(F.max(F.when(F.col("_pair") == i, F.col("_prob"))).cast("double").alias(prob_name))
        return joined.groupBy(key).agg(*aggs)

    # Every input row yields one long row per pair, so each part holds every key.
    parts = [pivot(ids, *how) for how, ids in sorted(groups.items())]
    wide = parts[0]
    for part in parts[1:]:
        wide = wide.join(part, key)
    return wide.select(key, *feature_names(families))

"""Time-ordered features: click gaps, per-day first/last gaps, prior-day and history counts.

Skew: every feature here is computed without putting all rows of one key into
one task.  Per-key-and-day counts are aggregated first (map-side combine), so
windows only ever run over one row per (key, day).  Gaps to the previous and
next click run inside (key, time bucket) groups; the rows at bucket edges take
their neighbour from a per-(key, bucket) min/max table, so a heavy user is
spread over as many tasks as it has active buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklog.functions.timeparts import day_of_month, hour_bucket, hour_of_day
from clicklog.operators.joins import BROADCAST_ROWS, null_safe_join
from clicklog.schema import KEY, TS
from clicklog.session import cut_lineage

# Width of the time buckets that split one key's clicks for the gap windows.
GAP_BUCKET_SECONDS = 3600


def add_neighbour_times(df: DataFrame, key: str, ts: str = TS, tie: str = KEY,
                        bucket_seconds: int = GAP_BUCKET_SECONDS) -> DataFrame:
    """``df`` plus ``_<key>_prev_ts`` / ``_<key>_next_ts``: times of the previous / next
    row of the same ``key`` in (ts, tie) order, null at the ends and for a null key.

    Rows without a key are their own window partition (spread by ``tie``) and never
    match an edge row, so a common null value does not become one hot group.
    """
    null_key = F.col(key).isNull()
    bucket = F.floor(F.col(ts) / bucket_seconds)
    framed = df.select("*", null_key.alias("_nk"),
                       F.when(null_key, F.col(tie).cast("bigint")).otherwise(F.col(key).cast("bigint")).alias("_pk"),
                       bucket.alias("_bucket"))
    w = Window.partitionBy("_nk", "_pk", "_bucket").orderBy(ts, tie)
    framed = framed.select("*", F.lag(ts).over(w).alias("_prev"), F.lead(ts).over(w).alias("_next"))
    # One row per (key, bucket): the edge neighbours come from adjacent active buckets.
    edges = (df.where(~null_key)
               .groupBy(F.col(key).cast("bigint").alias("_pk"), bucket.alias("_bucket"))
               .agg(F.min(ts).alias("_bmin"), F.max(ts).alias("_bmax")))
    wb = Window.partitionBy("_pk").orderBy("_bucket")
    edges = edges.select(F.lit(False).alias("_nk"), "_pk", "_bucket",
                         F.lag("_bmax").over(wb).alias("_prev_bucket_max"),
                         F.lead("_bmin").over(wb).alias("_next_bucket_min"))
    joined = framed.join(edges, ["_nk", "_pk", "_bucket"], "left")
    prev = F.when(~F.col("_nk"), F.coalesce("_prev", "_prev_bucket_max"))
    nxt = F.when(~F.col("_nk"), F.coalesce("_next", "_next_bucket_min"))
    return joined.select(*df.columns, prev.alias(f"_{key}_prev_ts"), nxt.alias(f"_{key}_next_ts"))


def click_gaps(df: DataFrame, keys: tuple[str, ...] = ("user_id", "item_id"), ts: str = TS,
               tie: str = KEY) -> DataFrame:
    """Per key: ``<key>_lasttime_diff`` (ts - previous ts, -1 first), ``<key>_nexttime_diff``
    (next ts - ts, -1 last) and ``<key>_nexttime_diff_literal`` (minus the last-time diff,
    -1 first, the form the original job computed).

    The neighbour times of each key are added to the rows one key after the other,
    so the rows are never re-joined by ``tie``.
    """
    # The narrow input is materialised once, so every branch reads it instead of
    # recomputing whatever produced ``df``.
    out = cut_lineage(df.select(tie, ts, *keys))
    for key in keys:
        out = add_neighbour_times(out, key, ts, tie)
    t = F.col(ts)
    last = [F.coalesce(t - F.col(f"_{k}_prev_ts"), F.lit(-1)).cast("bigint").alias(f"{k}_lasttime_diff")
            for k in keys]
    nxt = [F.coalesce(F.col(f"_{k}_next_ts") - t, F.lit(-1)).cast("bigint").alias(f"{k}_nexttime_diff")
           for k in keys]
    literal = [F.coalesce(F.col(f"_{k}_prev_ts") - t, F.lit(-1)).cast("bigint").alias(f"{k}_nexttime_diff_literal")
               for k in keys]
    return out.select(tie, *last, *nxt, *literal)


def day_first_last_gaps(df: DataFrame, ts: str = TS, key: str = KEY) -> DataFrame:
    """Seconds from the first / to the last row of the same day per user, brand-user and
    shop-user group (time order), and per item in (user_id, ts, key) order.

    Groups are aggregates joined back (null-safe: a null key value is its own group);
    a one-row group gives -1 in both columns.
    """
    base = cut_lineage(df.select(key, ts, "user_id", "item_id", "item_brand_id", "shop_id",
                                 day_of_month(ts).alias("_day")))
    groups = {"u": ["user_id", "_day"], "b": ["item_brand_id", "user_id", "_day"],
              "s": ["shop_id", "user_id", "_day"]}
    # Each group table is joined onto the rows in turn (no re-join by row key).
    out = base
    for tag, keys in groups.items():
        agg = base.groupBy(*keys).agg(F.min(ts).alias("_gmin"), F.max(ts).alias("_gmax"),
                                      F.count(F.lit(1)).alias("_gn"))
        out = null_safe_join(out, agg, keys)
        first = F.when(F.col("_gn") > 1, F.col(ts) - F.col("_gmin")).otherwise(F.lit(-1))
        last = F.when(F.col("_gn") > 1, F.col("_gmax") - F.col(ts)).otherwise(F.lit(-1))
        out = out.select(*base.columns, *[c for c in out.columns if c.endswith("_day_diffTime_first")
                                          or c.endswith("_day_diffTime_last")],
                         first.cast("bigint").alias(f"{tag}_day_diffTime_first"),
                         last.cast("bigint").alias(f"{tag}_day_diffTime_last"))
    # Item-day: first and last row in (user_id, ts, key) order, as the original job sorted.
    ikeys = ["item_id", "_day"]
    order = F.struct("user_id", ts, key)
    iagg = base.groupBy(*ikeys).agg(F.min(order).alias("_first"), F.max(order).alias("_last"),
                                    F.count(F.lit(1)).alias("_gn"))
    out = null_safe_join(out, iagg, ikeys)
    ifirst = F.when(F.col("_gn") > 1, F.col(ts) - F.col(f"_first.{ts}")).otherwise(F.lit(-1))
    ilast = F.when(F.col("_gn") > 1, F.col(f"_last.{ts}") - F.col(ts)).otherwise(F.lit(-1))
    out = out.select("*", ifirst.cast("bigint").alias("i_day_diffTime_first"),
                     ilast.cast("bigint").alias("i_day_diffTime_last"))
    order_out = ["u_day_diffTime_first", "u_day_diffTime_last", "i_day_diffTime_first", "i_day_diffTime_last",
                 "b_day_diffTime_first", "b_day_diffTime_last", "s_day_diffTime_first", "s_day_diffTime_last"]
    return out.select(key, *order_out)


def daily_key_counts(df: DataFrame, key: str | list[str], day: str = "day") -> DataFrame:
    """(key..., day, n, prev_day_n, before_n): rows on the day, on day - 1, on all earlier days.

    The window runs over the per-(key, day) aggregate, one row per active day of a
    key, so a heavy key never fills a window buffer with its rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    daily = df.where(present).groupBy(*keys, day).agg(F.count(F.lit(1)).alias("n"))
    w_prev = Window.partitionBy(*keys).orderBy(day).rangeBetween(-1, -1)
    w_before = Window.partitionBy(*keys).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    return daily.select(*keys, day, "n",
                        F.coalesce(F.sum("n").over(w_prev), F.lit(0)).alias("prev_day_n"),
                        F.coalesce(F.sum("n").over(w_before), F.lit(0)).alias("before_n"))


def history_counts(df: DataFrame, keys: dict[str, str], which: str, first_day: int = 19,
                   last_day: int = 25, key: str = KEY, ts: str = TS,
                   broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Per row and key: rows of the same key on the previous day (``which='prev'``) or
    on all earlier days (``which='before'``), only for days in [first_day, last_day].

    ``keys`` maps a key column to its output column name.

    Plan: the key columns are unpivoted so every key's per-(key, day) counts come
    from one aggregate, materialised and sized exactly; each key's table is then
    joined onto the rows on (key, day) -- broadcast when under ``broadcast_rows``,
    otherwise shuffled -- one join after the other, with no re-join by row key.
    """
    src = "prev_day_n" if which == "prev" else "before_n"
    base = cut_lineage(df.select(key, *keys, day_of_month(ts).alias("day")))
    cells = F.explode(F.array(*[F.struct(F.lit(k).alias("_key"), F.col(k).cast("bigint").alias("_value"))
                                for k in keys])).alias("_cell")
    long = base.select("day", cells).select("_cell._key", "_cell._value", "day")
    tables = cut_lineage(daily_key_counts(long.withColumnRenamed("_value", "_v"), ["_key", "_v"])
                         .select("_key", "_v", "day", F.col(src).alias("_n")))
    sizes = {r["_key"]: r["n"] for r in tables.groupBy("_key").agg(F.count(F.lit(1)).alias("n")).collect()}
    out = base
    for k, name in keys.items():
        table = tables.where(F.col("_key") == k).select(F.col("_v").alias(f"_{k}_v"), F.col("day").alias("_day"),
                                                        F.col("_n").alias(name))
        if sizes.get(k, 0) <= broadcast_rows:
            table = F.broadcast(table)
        cond = (F.col(k).cast("bigint") == F.col(f"_{k}_v")) & (F.col("day") == F.col("_day"))
        out = out.join(table, cond, "left").drop(f"_{k}_v", "_day")
    gate = F.col("day").between(first_day, last_day)
    return out.select(key, *[F.when(gate, F.coalesce(F.col(n), F.lit(0))).cast("bigint").alias(n)
                             for n in keys.values()])


def user_query_counts(df: DataFrame, key: str = KEY, ts: str = TS) -> DataFrame:
    """Rows of the same user on the same day, and in the same day and hour."""
    base = cut_lineage(df.select(key, "user_id", day_of_month(ts).alias("_day"), hour_of_day(ts).alias("_hour")))
    per_day = base.groupBy("user_id", "_day").agg(F.count(F.lit(1)).alias("user_query_day"))
    per_hour = base.groupBy("user_id", "_day", "_hour").agg(F.count(F.lit(1)).alias("user_query_day_hour"))
    out = (null_safe_join(base, per_day, ["user_id", "_day"])
           .transform(lambda d: null_safe_join(d, per_hour, ["user_id", "_day", "_hour"])))
    return out.select(key, F.col("user_query_day").cast("bigint"), F.col("user_query_day_hour").cast("bigint"))


def hour_habit(df: DataFrame, ts: str = TS) -> DataFrame:
    """Per user: rows in each of four parts of the day (``shop_habit_1..4``), 0 if none."""
    bucket = hour_bucket(hour_of_day(ts))
    counts = (df.select("user_id", bucket.alias("_b"))
                .groupBy("user_id").pivot("_b", [1, 2, 3, 4]).agg(F.count(F.lit(1))))
    return counts.select("user_id", *[F.coalesce(F.col(str(b)), F.lit(0)).cast("bigint").alias(f"shop_habit_{b}")
                                      for b in (1, 2, 3, 4)])

"""Global ranks without a one-partition window.

A ``Window`` with only an ``orderBy`` moves every row into one task.  Here the
values are range-partitioned instead (Spark samples the key distribution, so a
hot value range is split over several tasks), each partition is sorted and
numbered locally, and a prefix sum over the per-partition row counts -- one row
per partition, a table whose size is bounded by the partition count -- turns
local numbers into global ranks.  The numbered set is checkpointed first
because range-partition sampling is not repeatable on recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklog.operators.joins import maybe_broadcast
from clicklog.session import cut_lineage

_LOCAL_MASK = (1 << 33) - 1


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def global_rank(df: DataFrame, order_cols: list[str], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add a 0-based rank over the total order ``order_cols`` (which must be unique per row)."""
    n = _partitions(df, partitions)
    numbered = (df.repartitionByRange(n, *order_cols)
                  .sortWithinPartitions(*order_cols)
                  .withColumn("_pid", F.spark_partition_id())
                  .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_MASK))))
    numbered = cut_lineage(numbered)
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: the prefix sum runs on a table bounded by the partition count.
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_pid")
                    .withColumn(rank_col, F.col("_offset") + F.col("_local"))
                    .drop("_pid", "_local", "_offset"))


def rank_within_groups(df: DataFrame, group_cols: list[str], order_cols: list[str],
                       rank_col: str = "rank", size_col: str | None = None,
                       partitions: int | None = None) -> DataFrame:
    """0-based rank inside each group by a unique order, from one global ranking.

    The rank of a row inside its group is its global rank minus the global rank
    of the group's first row; the per-group table is an aggregate (one row per
    group), joined back.  ``size_col`` optionally adds the group's row count.
    """
    ranked = global_rank(df, group_cols + order_cols, "_grank", partitions)
    firsts = cut_lineage(ranked.groupBy(*group_cols).agg(F.min("_grank").alias("_gfirst"),
                                                         F.count(F.lit(1)).alias("_gsize")))
    # Shuffled by group, all rows of a large group would meet in one task.
    out = (ranked.join(maybe_broadcast(firsts, firsts.count()), group_cols)
                 .withColumn(rank_col, (F.col("_grank") - F.col("_gfirst")).cast("bigint")))
    if size_col:
        out = out.withColumnRenamed("_gsize", size_col)
    return out.drop("_grank", "_gfirst", "_gsize")


def dense_codes(values: DataFrame, group_col: str | None, value_col: str,
                code_col: str = "code", partitions: int | None = None) -> DataFrame:
    """Dense 0-based codes of the sorted distinct non-null values (per group if given).

    Returns the code table ``(group_col?, value_col, code_col)``: one row per distinct value.
    """
    keys = ([group_col] if group_col else []) + [value_col]
    distinct = values.select(*keys).where(F.col(value_col).isNotNull()).distinct()
    if group_col:
        coded = rank_within_groups(distinct, [group_col], [value_col], code_col, partitions=partitions)
    else:
        coded = global_rank(distinct, [value_col], code_col, partitions)
    return coded.withColumn(code_col, F.col(code_col).cast("int"))


def ntile_from_rank(rank: str, size: str, k: int) -> F.Column:
    """Block number 1..k of a 0-based rank among ``size`` rows: contiguous, as equal as
    possible, larger blocks first (the ``ntile`` rule)."""
    r, n = F.col(rank), F.col(size)
    q = F.floor(n / k)
    rem = n - q * k
    big = rem * (q + 1)
    return (F.when(r < big, F.floor(r / (q + 1)) + 1)
             .otherwise(F.floor((r - big) / F.greatest(q, F.lit(1))) + 1 + rem)).cast("int")


def running_total(df: DataFrame, group_cols: list[str], order_cols: list[str], value_cols: list[str],
                  suffix: str = "_cum", partitions: int | None = None) -> DataFrame:
    """Inclusive running sums of ``value_cols`` inside each group in a unique order.

    Skew-safe: rows are range-partitioned on (group, order), so one large group is
    spread over several partitions; each partition sums locally and the totals of the
    earlier partitions of the same group -- a table of one row per (partition, group)
    -- are added back.
    """
    n = _partitions(df, partitions)
    keys = group_cols + order_cols
    numbered = cut_lineage(df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id()))
    w_local = (Window.partitionBy("_pid", *group_cols).orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = numbered.select("*", *[F.sum(v).over(w_local).alias(f"_loc_{v}") for v in value_cols])
    part_tot = numbered.groupBy("_pid", *group_cols).agg(*[F.sum(v).alias(f"_tot_{v}") for v in value_cols])
    w_prev = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_tot.select("_pid", *group_cols, *[
        F.coalesce(F.sum(f"_tot_{v}").over(w_prev), F.lit(0)).alias(f"_off_{v}") for v in value_cols])
    out = local.join(offsets, ["_pid", *group_cols])
    return out.select(*df.columns, *[(F.col(f"_loc_{v}") + F.col(f"_off_{v}")).alias(f"{v}{suffix}")
                                     for v in value_cols])

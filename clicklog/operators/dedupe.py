"""De-duplication of impression logs.

Copies of one ``instance_id`` are resolved by an explicit precedence instead of
file order, so results never depend on how rows are partitioned.  Every variant
is one shuffle by ``instance_id`` followed by a per-key ordering; exact copies
collapse because the tie-break finally runs over every column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklog.schema import KEY, LABEL, TS

# Precedence among conflicting copies of one impression.
COPY_ORDER = [TS, "context_page_id", LABEL]


def _asc_last(name: str) -> Column:
    return F.col(name).asc_nulls_last()


def keep_first(df: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """One row per ``key``: the first row by ``order``, ties broken over every other column.

    The tie-break over all remaining columns makes the choice total, so exact
    copies collapse and the result is independent of row order.  It also means that
    every column of ``df`` is read and shuffled: select those needed beforehand.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*order, *[_asc_last(c) for c in rest])
    return (df.withColumn("_copy_rank", F.row_number().over(w))
              .filter(F.col("_copy_rank") == 1)
              .drop("_copy_rank"))


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Drop exact duplicate rows (nulls equal to nulls)."""
    return df.dropDuplicates()


def dedupe_by_key(df: DataFrame, key: str = KEY, order_cols: list[str] | None = None) -> DataFrame:
    """One row per impression id: smallest timestamp, then page, then label (nulls last)."""
    order = [_asc_last(c) for c in (order_cols or COPY_ORDER)]
    return keep_first(df, key, order)


def stack_sources(train: DataFrame, test: DataFrame) -> DataFrame:
    """Stack the labelled and unlabelled logs with a ``source`` column ('train' / 'test')."""
    return (train.withColumn("source", F.lit("train"))
                 .unionByName(test.withColumn("source", F.lit("test")), allowMissingColumns=True))


def upsert_impressions(stacked: DataFrame, key: str = KEY) -> DataFrame:
    """One row per impression id of a stacked log: a train copy beats a test copy,
    then the copy precedence of :func:`dedupe_by_key` applies.

    Idempotent: feeding the output back as another input changes nothing.
    """
    source_rank = F.when(F.col("source") == "train", 0).when(F.col("source") == "test", 1).otherwise(2)
    order = [source_rank.asc()] + [_asc_last(c) for c in COPY_ORDER]
    return keep_first(stacked, key, order)


def duplicate_key_flags(df: DataFrame, key: str = KEY) -> DataFrame:
    """Per key: number of copies, number of distinct versions, and whether they conflict.

    Two aggregations: exact rows are first counted per full row (map-side combine),
    then rolled up per key, so a key with many copies never sits in one buffer.
    """
    per_version = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (per_version.groupBy(key)
            .agg(F.sum("_n").cast("bigint").alias("copies"), F.count(F.lit(1)).cast("bigint").alias("versions"))
            .withColumn("conflicting", F.col("versions") > 1))

"""The cleaned inputs most jobs start from: one row per impression id.

A job names the log columns it uses, and only those are read and shuffled, beside the id and
the columns that decide between copies.  Copies that still tie are ordered by the job's own
columns.  So the choice never depends on how rows are partitioned, but two jobs may keep
different copies where copies differ in nothing else than other columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from clicklog.operators.dedupe import COPY_ORDER, dedupe_by_key, stack_sources, upsert_impressions
from clicklog.schema import KEY, LOG_COLUMNS
from clicklog.sources.tables import read_test_log, read_train_log


def _used(log: DataFrame, columns: Iterable[str] | None) -> DataFrame:
    wanted = set(LOG_COLUMNS if columns is None else columns) | {KEY, *COPY_ORDER}
    return log.select(*[c for c in LOG_COLUMNS if c in wanted])


def kept_train(spark: SparkSession, data_dir: str, columns: Iterable[str] | None = None) -> DataFrame:
    """The labelled log: the smallest timestamp, then page, then label.  All columns if none are named."""
    return dedupe_by_key(_used(read_train_log(spark, data_dir), columns))


def kept_test(spark: SparkSession, data_dir: str, columns: Iterable[str] | None = None) -> DataFrame:
    """The unlabelled log, by the same order."""
    return dedupe_by_key(_used(read_test_log(spark, data_dir), columns))


def kept_impressions(spark: SparkSession, data_dir: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Both logs stacked, with ``source``; a labelled copy beats an unlabelled one."""
    return upsert_impressions(stack_sources(_used(read_train_log(spark, data_dir), columns),
                                            _used(read_test_log(spark, data_dir), columns)))

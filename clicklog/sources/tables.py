"""Read the log tables from a folder of Parquet files (``<dir>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklog.schema import LOG_COLUMNS, LOG_TYPES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_train_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled impression log, typed to the log schema."""
    return conform_log(read_table(spark, data_dir, "train_log"))


def read_test_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unlabelled impression log; ``is_trade`` is added as a null int."""
    return conform_log(read_table(spark, data_dir, "test_log"))


def conform_log(df: DataFrame) -> DataFrame:
    """Project a log frame onto the log columns in their order, filling absent ones with null."""
    cols = []
    for name in LOG_COLUMNS:
        if name in df.columns:
            cols.append(F.col(name).cast(LOG_TYPES[name]).alias(name))
        else:
            cols.append(F.lit(None).cast(LOG_TYPES[name]).alias(name))
    return df.select(*cols)

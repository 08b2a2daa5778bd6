"""Cleaning and splitting jobs over the impression logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklog.functions.timeparts import day_of_month
from clicklog.operators import dedupe
from clicklog.plans.impressions import kept_train
from clicklog.session import work_path
from clicklog.sources.tables import read_test_log, read_train_log
from clicklog.sources.writers import write_table
from clicklog.schema import KEY


def dedupe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct row of the labelled log once."""
    return dedupe.dedupe_rows(read_train_log(spark, data_dir))


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per impression id of the labelled log by copy precedence."""
    return dedupe.dedupe_by_key(read_train_log(spark, data_dir))


def duplicate_key_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies and distinct versions per impression id."""
    return dedupe.duplicate_key_flags(read_train_log(spark, data_dir))


def impression_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both logs merged into one keyed impression table, written as Parquet."""
    merged = dedupe.upsert_impressions(dedupe.stack_sources(read_train_log(spark, data_dir), read_test_log(spark, data_dir)))
    target = out_dir or work_path(spark, "impressions")
    write_table(merged, target)
    return spark.read.parquet(target)


def _split(df: DataFrame, first_day: int, holdout_day: int) -> DataFrame:
    day = day_of_month("context_timestamp")
    return (df.select(KEY, day.alias("day"))
              .where(F.col("day").between(first_day, holdout_day))
              .withColumn("split", F.when(F.col("day") == holdout_day, "test").otherwise("train")))


def split_by_day_window(spark: SparkSession, data_dir: str, first_day: int = 18,
                        holdout_day: int = 24) -> DataFrame:
    """Days first_day..holdout_day-1 -> 'train', holdout_day -> 'test'; other days left out."""
    return _split(kept_train(spark, data_dir, []), first_day, holdout_day)


def split_by_day_cut(spark: SparkSession, data_dir: str, holdout_day: int = 24) -> DataFrame:
    """Days before holdout_day -> 'train', holdout_day -> 'test'; later days left out."""
    day = day_of_month("context_timestamp")
    return (kept_train(spark, data_dir, []).select(KEY, day.alias("day"))
            .where(F.col("day") <= holdout_day)
            .withColumn("split", F.when(F.col("day") == holdout_day, "test").otherwise("train")))

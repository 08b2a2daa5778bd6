"""Streams over tables whose part files were finished, or came, in another order than their rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clicklog.plans import raw_logs
from clicklog.plans.impressions import kept_impressions, kept_train
from clicklog.streaming import jobs


def write_parts(table, folder: str, conditions: list) -> None:
    """The rows of each condition as one part file, each finished a minute after the one before."""
    finished = set()
    for number, condition in enumerate(conditions):
        table.where(condition).coalesce(1).write.mode("append").parquet(folder)
        for name in set(os.listdir(folder)) - finished:
            os.utime(f"{folder}/{name}", (1.7e9 + 60 * number,) * 2)
            finished.add(name)


def counts(rows, *groups: str):
    return rows.groupBy(*groups).agg(F.count(F.lit(1)), F.count(F.when(F.col("is_trade") == 1, 1)))


def test_no_part_makes_another_late(spark, sf001, scratch):
    late = F.col("context_timestamp") > F.lit(spark.read.parquet(f"{sf001}/train_log.parquet").agg(
        F.percentile_approx("context_timestamp", 0.5)).head()[0])
    for name in ("train_log", "test_log"):
        write_parts(spark.read.parquet(f"{sf001}/{name}.parquet"), f"{scratch}/{name}.parquet", [late, ~late])
    seconds = F.timestamp_seconds("context_timestamp")

    hourly = jobs.hourly_conversion_stream(spark, scratch, f"{scratch}/hourly")
    expected = counts(kept_train(spark, sf001).withColumn("hour_start", F.date_trunc("hour", seconds)),
                      "hour_start", "context_page_id")
    assert sorted(map(tuple, hourly.collect())) == sorted(map(tuple, expected.collect()))

    daily = jobs.shop_day_stream_counts(spark, scratch, f"{scratch}/daily").drop("users")
    expected = counts(kept_impressions(spark, sf001).withColumn("day", F.dayofmonth(seconds)), "shop_id", "day")
    assert sorted(map(tuple, daily.collect())) == sorted(map(tuple, expected.collect()))


def test_lines_wait_for_their_header(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/raw_log_lines.parquet")
    folder = f"{scratch}/raw_log_lines.parquet"
    for part in (F.col("line_no") > 9, F.col("line_no").between(2, 9), F.col("line_no") == 1):
        lines.where(part).coalesce(1).write.mode("append").parquet(folder)
        streamed = jobs.streaming_log_ingest(spark, scratch, f"{scratch}/state")
    expected = raw_logs.ingest_raw_log_files(spark, sf001, f"{scratch}/batch")
    assert sorted(map(str, streamed.collect())) == sorted(map(str, expected.collect()))
    rejected = jobs.ingest_sink(f"{scratch}/state").rejects.latest(spark)
    expected = raw_logs.raw_log_quarantine(spark, sf001).select(*rejected.columns)
    assert sorted(map(str, rejected.collect())) == sorted(map(str, expected.collect()))

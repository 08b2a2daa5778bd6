"""Job-level checks without reference SQL: laws of the contracts, restarts, round trips, models."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from clicklog.plans import raw_logs, reports, scoring
from clicklog.plans.impressions import kept_train
from clicklog.sources import raw_lines
from clicklog.streaming import jobs


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_streaming_ingest_equals_batch_and_survives_restart(spark, sf001, scratch):
    batch = raw_logs.ingest_raw_log_files(spark, sf001, f"{scratch}/batch")
    first = jobs.streaming_log_ingest(spark, sf001, f"{scratch}/stream")
    again = jobs.streaming_log_ingest(spark, sf001, f"{scratch}/stream")
    assert _rows(first) == _rows(batch) == _rows(again)


def test_shop_day_stream_matches_batch(spark, sf001, scratch):
    from clicklog.plans.impressions import kept_impressions
    streamed = jobs.shop_day_stream_counts(spark, sf001, f"{scratch}/s")
    kept = kept_impressions(spark, sf001).withColumn("day", F.dayofmonth(F.timestamp_seconds("context_timestamp")))
    expected = kept.groupBy("shop_id", "day").agg(
        F.count(F.lit(1)).alias("impressions"), F.count(F.when(F.col("is_trade") == 1, 1)).alias("purchases"),
        F.countDistinct("user_id").alias("users"))
    assert _rows(streamed) == _rows(expected.select(*streamed.columns))


def test_hourly_stream_matches_batch(spark, sf001, scratch):
    streamed = jobs.hourly_conversion_stream(spark, sf001, f"{scratch}/h")
    kept = kept_train(spark, sf001).withColumn("hour_start", F.date_trunc("hour", F.timestamp_seconds("context_timestamp")))
    expected = kept.groupBy("hour_start", "context_page_id").agg(
        F.count(F.lit(1)).alias("impressions"), F.count(F.when(F.col("is_trade") == 1, 1)).alias("purchases"))
    assert _rows(streamed) == _rows(expected)


def test_raw_summary_law(spark, odd):
    s = raw_logs.raw_log_file_summary(spark, odd)
    for r in s.collect():
        assert r["headers"] + r["blanks"] + r["valid"] + r["rejected"] == r["lines"]


def test_raw_parser_on_made_up_lines(spark):
    # made-up delivery: a header, a blank, a tab-separated line, a bad int, a short line, the header again
    header = "instance_id item_id is_trade"
    lines = [("train_x.txt", 1, header), ("train_x.txt", 2, "   "), ("train_x.txt", 3, "1\t2  0\r"),
             ("train_x.txt", 4, "2 7.5 1"), ("train_x.txt", 5, "3 4"), ("train_x.txt", 6, " " + header),
             ("test_y.txt", 1, "instance_id item_id"), ("test_y.txt", 2, "1 9"), ("train_x.txt", 7, "1\t2  0\r")]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string").withColumn(
        "received_at", F.current_timestamp())
    kinds = {(r["file_name"], r["line_no"]): (r["kind"], r["reason"]) for r in raw_lines.classify_lines(df).collect()}
    assert kinds[("train_x.txt", 2)][0] == "blank"
    assert kinds[("train_x.txt", 3)][0] == "valid"
    assert kinds[("train_x.txt", 4)] == ("rejected", "bad_value")
    assert kinds[("train_x.txt", 5)] == ("rejected", "field_count")
    assert kinds[("train_x.txt", 6)][0] == "header"
    rows = {r["instance_id"]: (r["item_id"], r["is_trade"], r["source"], r["file_name"], r["line_no"])
            for r in raw_lines.ingest(df).collect()}
    assert rows == {1: (9, None, "test", "test_y.txt", 2)}
    summary = {r["file_name"]: r["repeated"] for r in raw_lines.file_summary(df).collect()}
    assert summary["train_x.txt"] == 1


def test_submission_file_round_trip(spark, sf001, scratch):
    table = scoring.submission_file_write(spark, sf001, f"{scratch}/subs")
    back = spark.read.option("header", True).option("sep", " ").csv(f"{scratch}/subs")
    assert sorted(back.columns) == ["instance_id", "predicted_score", "run_id"]
    assert back.count() == table.count()
    per_run = table.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("instance_id").alias("d"))
    requests = spark.read.parquet(f"{sf001}/test_log.parquet").select("instance_id").distinct().count()
    assert all(r["n"] == r["d"] == requests for r in per_run.collect())


def test_quantiles_within_rank_error(spark, sf001):
    q = {r["run_id"]: r for r in scoring.approx_score_quantiles(spark, sf001).collect()}
    subs = spark.read.parquet(f"{sf001}/submissions.parquet").where(
        F.col("predicted_score").isNotNull() & ~F.isnan("predicted_score"))
    for run, r in q.items():
        scores = sorted(x[0] for x in subs.where(F.col("run_id") == run).select("predicted_score").collect())
        n = len(scores)
        for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = sum(1 for s in scores if s < r[name])
            hi = sum(1 for s in scores if s <= r[name])
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_top_properties_exact_counts(spark, sf001):
    top = {r["property_id"]: r["rows_estimate"] for r in reports.approx_top_properties(spark, sf001).collect()}
    kept = kept_train(spark, sf001).select("instance_id", "item_property_list").collect()
    counts = {}
    for r in kept:
        for p in set(x for x in (r[1] or "").split(";") if x):
            counts[p] = counts.get(p, 0) + 1
    best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    assert top == dict(best)


def test_distinct_users_estimate_error(spark, sf001):
    est = reports.approx_distinct_users_by_shop_day(spark, sf001)
    both = spark.read.parquet(f"{sf001}/train_log.parquet").select("shop_id", "user_id", "context_timestamp") \
        .unionByName(spark.read.parquet(f"{sf001}/test_log.parquet").select("shop_id", "user_id", "context_timestamp"))
    exact = both.groupBy("shop_id", F.dayofmonth(F.timestamp_seconds("context_timestamp")).alias("day")) \
        .agg(F.countDistinct("user_id").alias("n"))
    rows = est.join(exact, ["shop_id", "day"]).collect()
    errs = [abs(r["users_estimate"] - r["n"]) / max(r["n"], 1) for r in rows]
    assert max(errs) <= 0.15 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)

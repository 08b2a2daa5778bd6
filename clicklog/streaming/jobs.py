"""Streaming jobs over the logs, run to completion with an available-now trigger.

Each job reads its table(s) as a file stream, keeps its progress in a streaming
checkpoint and its state in versioned tables under one folder, so stopping and
restarting the job from that folder neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklog.operators.dedupe import COPY_ORDER
from clicklog.plans.scoring import holdout_labels
from clicklog.schema import KEY, LABEL, LOG_SCHEMA, TS
from clicklog.session import cut_lineage, state_path
from clicklog.sources import raw_lines
from clicklog.sources.tables import conform_log
from clicklog.streaming.keyed import KeyedAggregateSink, KeyedUpsertSink
from clicklog.streaming.scoreboard import ScoreboardSink

LATENESS_SECONDS = 36 * 3600
_LOG_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LOG_SCHEMA.fields)
_TEST_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LOG_SCHEMA.fields if f.name != LABEL)


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    """One table of ``data_dir`` as a file stream; a micro-batch takes all files that are new.

    A table's part files are listed by when their writing ended, which says nothing about the
    order of their rows.  Read together, no part can make the rows of another one late.
    The pattern matches the table's name only; as a pattern it may be a file or a folder of part files.
    """
    return spark.readStream.schema(schema).parquet(f"{data_dir}/{name}.parque[t]")


def _run(stream: DataFrame, sink, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _asc_last(c: str):
    return F.col(c).asc_nulls_last()


def shop_day_sink(base: str) -> KeyedAggregateSink:
    source_rank = F.when(F.col("source") == "train", 0).otherwise(1)
    return KeyedAggregateSink(
        base, rows_schema=_LOG_DDL + ", source string",
        result_schema="shop_id bigint, day int, impressions bigint, purchases bigint, users bigint",
        key=KEY, order=[source_rank.asc()] + [_asc_last(c) for c in COPY_ORDER], event_seconds=TS,
        group_cols=[F.col("shop_id"), F.dayofmonth(F.timestamp_seconds(TS)).alias("day")],
        aggs=[F.count(F.lit(1)).alias("impressions"),
              F.count(F.when(F.col(LABEL) == 1, F.lit(1))).alias("purchases"),
              F.countDistinct("user_id").alias("users")],
        lateness_seconds=LATENESS_SECONDS, log=F.col("source"))


def shop_day_stream_counts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per (shop, day): impressions, purchases and distinct users of the resolved impressions."""
    base = state_dir or state_path(spark, data_dir, "stream_shop_day")
    train = conform_log(table_stream(spark, data_dir, "train_log", _LOG_DDL)).withColumn("source", F.lit("train"))
    test = conform_log(table_stream(spark, data_dir, "test_log", _TEST_DDL)).withColumn("source", F.lit("test"))
    sink = shop_day_sink(base)
    _run(train.unionByName(test), sink, f"{base}/checkpoint")
    return sink.result.latest(spark)


def hourly_sink(base: str) -> KeyedAggregateSink:
    return KeyedAggregateSink(
        base, rows_schema=_LOG_DDL,
        result_schema="hour_start timestamp, context_page_id int, impressions bigint, purchases bigint",
        key=KEY, order=[_asc_last(c) for c in COPY_ORDER], event_seconds=TS,
        group_cols=[F.date_trunc("hour", F.timestamp_seconds(TS)).alias("hour_start"), F.col("context_page_id")],
        aggs=[F.count(F.lit(1)).alias("impressions"),
              F.count(F.when(F.col(LABEL) == 1, F.lit(1))).alias("purchases")],
        lateness_seconds=LATENESS_SECONDS)


def hourly_conversion_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per (hour, page): impressions and purchases of the resolved labelled impressions."""
    base = state_dir or state_path(spark, data_dir, "stream_hourly")
    stream = conform_log(table_stream(spark, data_dir, "train_log", _LOG_DDL))
    sink = hourly_sink(base)
    _run(stream, sink, f"{base}/checkpoint")
    return sink.result.latest(spark)


_ROW_DDL = _LOG_DDL + ", source string, file_name string, line_no bigint"


def _parse_batch(batch: DataFrame, known_headers: DataFrame):
    classified = raw_lines.classify_lines(batch, known_headers)
    rows = raw_lines.typed_rows(classified)
    rejects = (classified.where(F.col("kind") == "rejected")
               .select("file_name", "line_no", "line", "reason"))
    return rows, raw_lines.file_headers(batch), rejects


def ingest_sink(base: str) -> KeyedUpsertSink:
    return KeyedUpsertSink(base, rows_schema=_ROW_DDL, key=KEY,
                           order=[F.col("file_name").asc(), F.col("line_no").asc()],
                           transform=_parse_batch, headers_schema="file_name string, _header_text string",
                           rejects_schema="file_name string, line_no bigint, line string, reason string")


def streaming_log_ingest(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Delivered lines streamed into a keyed impression table; bad lines quarantined."""
    base = state_dir or state_path(spark, data_dir, "stream_ingest")
    schema = "file_name string, line_no bigint, line string, received_at timestamp"
    stream = table_stream(spark, data_dir, "raw_log_lines", schema)
    sink = ingest_sink(base)
    _run(stream, sink, f"{base}/checkpoint")
    return sink.rows.latest(spark)


def run_scoreboard_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Each scoring run's log-loss on the hold-out day, hour by hour, as its scores came in."""
    base = state_dir or state_path(spark, data_dir, "stream_scoreboard")
    stream = table_stream(spark, data_dir, "score_arrivals",
                          "run_id string, instance_id bigint, predicted_score double, submitted_at timestamp")
    sink = ScoreboardSink(base, cut_lineage(holdout_labels(spark, data_dir)))
    _run(stream, sink, f"{base}/checkpoint")
    return sink.scoreboard(spark)

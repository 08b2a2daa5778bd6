"""Streams into keyed tables: impression upserts and event-time aggregates over them.

Copies of one impression may arrive in different micro-batches, and the copy
that must win can arrive last.  Each micro-batch therefore merges its rows into
a keyed impression table by the copy precedence, then recomputes only the
aggregate groups the batch touched (its own groups and the groups of the copies
it replaced) and upserts them into the result table.  Rows later than the
allowed lateness behind the largest event time of earlier micro-batches are dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklog.operators.dedupe import keep_first
from clicklog.streaming.tables import VersionedTable


class KeyedAggregateSink:
    """``foreachBatch`` function maintaining keyed rows and per-group aggregates."""

    def __init__(self, base: str, rows_schema: str, result_schema: str, key: str, order: list[Column],
                 event_seconds: str, group_cols: list[Column], aggs: list[Column],
                 lateness_seconds: int, log: Column | None = None):
        self.rows = VersionedTable(f"{base}/rows", rows_schema)
        self.result = VersionedTable(f"{base}/result", result_schema)
        # Each log has its own clock: one that runs ahead doesn't make the other's rows late.
        self.log = F.lit("") if log is None else log
        self.clock = VersionedTable(f"{base}/max_event", "log string, max_event bigint")
        self.key, self.order = key, order
        self.event_seconds = event_seconds
        self.group_cols, self.aggs = group_cols, aggs
        self.lateness = lateness_seconds

    def _groups(self, df: DataFrame) -> DataFrame:
        return df.select(*self.group_cols)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev_rows = self.rows.read_before(spark, batch_id)
        prev_result = self.result.read_before(spark, batch_id)
        clock = {r["log"]: r["max_event"] for r in self.clock.read_before(spark, batch_id).collect()}
        for log, latest in clock.items():
            batch = batch.where((self.log != log) | (F.col(self.event_seconds) >= latest - self.lateness))
        batch = batch.select(*prev_rows.columns)
        merged = keep_first(prev_rows.unionByName(batch), self.key, self.order)
        merged = self.rows.commit(merged, batch_id)
        touched = batch.select(self.key).distinct()
        affected = (self._groups(batch)
                    .unionByName(self._groups(prev_rows.join(touched, self.key, "left_semi")))
                    .distinct())
        names = affected.columns
        fresh = merged.select("*", *self.group_cols).join(affected, names, "left_semi") \
            .groupBy(*names).agg(*self.aggs)
        result = prev_result.join(affected, names, "left_anti").unionByName(fresh)
        self.result.commit(result, batch_id)
        for log, latest in batch.groupBy(self.log.alias("log")).agg(F.max(self.event_seconds)).collect():
            clock[log] = max(latest, clock.get(log, latest))
        self.clock.commit(spark.createDataFrame(list(clock.items()), "log string, max_event bigint"), batch_id)


class KeyedUpsertSink:
    """``foreachBatch`` function upserting parsed rows into a keyed table.

    Lines of a file whose header hasn't come yet wait among the rejected ones, and are parsed
    again with each micro-batch until it has.
    """

    def __init__(self, base: str, rows_schema: str, key: str, order: list[Column],
                 transform: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame, DataFrame]],
                 headers_schema: str, rejects_schema: str):
        self.rows = VersionedTable(f"{base}/rows", rows_schema)
        self.headers = VersionedTable(f"{base}/headers", headers_schema)
        self.rejects = VersionedTable(f"{base}/quarantine", rejects_schema)
        self.key, self.order, self.transform = key, order, transform

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev_rows = self.rows.read_before(spark, batch_id)
        prev_headers = self.headers.read_before(spark, batch_id)
        prev_rejects = self.rejects.read_before(spark, batch_id)
        waiting = prev_rejects.join(prev_headers, "file_name", "left_anti")
        lines = batch.select("file_name", "line_no", "line").unionByName(waiting.drop("reason"))
        rows, headers, rejects = self.transform(lines, prev_headers)
        settled = prev_rejects.join(prev_headers, "file_name", "left_semi")
        merged = keep_first(prev_rows.unionByName(rows.select(*prev_rows.columns)), self.key, self.order)
        self.headers.commit(prev_headers.unionByName(headers).dropDuplicates(["file_name"]), batch_id)
        self.rejects.commit(settled.unionByName(rejects).dropDuplicates(["file_name", "line_no"]), batch_id)
        self.rows.commit(merged, batch_id)

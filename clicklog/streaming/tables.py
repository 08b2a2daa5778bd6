"""Versioned Parquet tables written by streaming micro-batches.

Micro-batch ``b`` writes version ``v=<b>`` of a table; a version counts once
Spark's commit marker (``_SUCCESS``) is there.  A replayed batch (after a
restart from the streaming checkpoint) rewrites the same version from the same
previous version, so the result is exactly-once without a transactional table
format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    """A Parquet table under ``path`` with one folder per committed micro-batch."""

    def __init__(self, path: str, schema: str):
        self.path = path.rstrip("/")
        self.schema = schema

    def _fs(self, spark: SparkSession):
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def versions(self, spark: SparkSession) -> list[int]:
        fs, jvm = self._fs(spark)
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
        return sorted(out)

    def read_before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The latest committed version older than ``batch_id`` (empty if none)."""
        older = [v for v in self.versions(spark) if v < batch_id]
        if not older:
            return spark.createDataFrame([], self.schema)
        return self.read_version(spark, older[-1])

    def read_version(self, spark: SparkSession, version: int) -> DataFrame:
        return spark.read.schema(self.schema).parquet(f"{self.path}/v={version}")

    def latest(self, spark: SparkSession) -> DataFrame:
        vs = self.versions(spark)
        if not vs:
            return spark.createDataFrame([], self.schema)
        return self.read_version(spark, vs[-1])

    def commit(self, df: DataFrame, batch_id: int) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{self.path}/v={batch_id}")
        return self.read_version(df.sparkSession, batch_id)

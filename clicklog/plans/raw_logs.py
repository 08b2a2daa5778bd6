"""Jobs over delivered log files: typed ingest, quarantine of bad lines, per-file summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklog.session import work_path
from clicklog.sources import raw_lines
from clicklog.sources.tables import read_table
from clicklog.sources.writers import write_table


def ingest_raw_log_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed impression rows written as a keyed table; bad lines written to the quarantine."""
    lines = read_table(spark, data_dir, "raw_log_lines")
    base = out_dir or work_path(spark, "raw_ingest")
    write_table(raw_lines.quarantine(lines), f"{base}/quarantine")
    write_table(raw_lines.ingest(lines), f"{base}/impressions")
    return spark.read.parquet(f"{base}/impressions")


def raw_log_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    lines = read_table(spark, data_dir, "raw_log_lines")
    target = out_dir or work_path(spark, "raw_quarantine")
    write_table(raw_lines.quarantine(lines), target)
    return spark.read.parquet(target)


def raw_log_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_lines.file_summary(read_table(spark, data_dir, "raw_log_lines"))

"""Delivered whitespace-separated log files, one table row per text line.

Input: ``(file_name, line_no, line, received_at)``.  Each file's line 1 is its
header.  A line is trimmed of spaces, tabs and carriage returns at both ends and
split on runs of spaces and tabs (a no-break space is not a separator).  Empty
lines and lines equal to the header are skipped; a data line is valid when it
has the header's field count and every field parses in its column's type.

The header of each file (one row per file, with its column positions) is joined
to its lines; parsing is a projection, so the whole job is a scan plus two small
shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklog.operators.dedupe import keep_first
from clicklog.schema import KEY, LOG_COLUMNS, LOG_TYPES

_EDGE_WS = r"^[ \t\r]+|[ \t\r]+$"
_SEPARATOR = r"[ \t]+"
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def trimmed(line: Column) -> Column:
    return F.regexp_replace(line, _EDGE_WS, "")


def file_headers(lines: DataFrame) -> DataFrame:
    """(file_name, _header_text): the trimmed line 1 of each file present in ``lines``."""
    return (lines.where(F.col("line_no") == 1)
                 .select("file_name", trimmed(F.col("line")).alias("_header_text")))


def classify_lines(lines: DataFrame, known_headers: DataFrame | None = None) -> DataFrame:
    """Add ``_text`` (trimmed), ``_fields``, one raw ``_v_<column>`` per log column and
    ``kind``: 'header', 'blank', 'valid' or 'rejected', plus ``reason`` for rejected lines.

    ``known_headers`` adds headers of files whose line 1 was delivered earlier.

    The line is trimmed and split once, below the join, so later checks only index
    the split array; the header's field count and column positions are resolved in
    the one-row-per-file header table, not per line.
    """
    headers = file_headers(lines)
    if known_headers is not None:
        headers = headers.unionByName(known_headers).dropDuplicates(["file_name"])
    header_fields = F.split(F.col("_header_text"), _SEPARATOR)
    headers = headers.select(
        "file_name", "_header_text", F.size(header_fields).alias("_header_size"),
        *[F.array_position(header_fields, n).cast("int").alias(f"_pos_{n}") for n in LOG_COLUMNS])
    split_lines = (lines.withColumn("_text", trimmed(F.col("line")))
                        .withColumn("_fields", F.split(F.col("_text"), _SEPARATOR)))
    df = split_lines.join(headers, "file_name", "left")
    df = df.select(*split_lines.columns, "_header_text", "_header_size",
                   *[_field(F.col(f"_pos_{n}")).alias(f"_v_{n}") for n in LOG_COLUMNS])
    count_ok = F.size("_fields") == F.col("_header_size")
    values_ok = _values_parse()
    kind = (F.when(F.col("_text") == "", "blank")
             .when(F.col("_text") == F.col("_header_text"), "header")
             .when(count_ok & values_ok, "valid")
             .otherwise("rejected"))
    reason = (F.when(F.col("kind") != "rejected", F.lit(None).cast("string"))
               .when(~count_ok, "field_count").otherwise("bad_value"))
    return df.withColumn("kind", kind).withColumn("reason", reason)


def _field(pos: Column) -> Column:
    return F.when(pos > 0, F.get(F.col("_fields"), pos - 1))


def _parses(value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return value.rlike(_INTEGER) & value.try_cast(dtype).isNotNull()
    if isinstance(dtype, T.DoubleType):
        return value.rlike(_DECIMAL) & value.try_cast(dtype).isNotNull()
    return F.lit(True)


def _values_parse() -> Column:
    ok = F.lit(True)
    for name in LOG_COLUMNS:
        v = F.col(f"_v_{name}")
        ok = ok & (v.isNull() | _parses(v, LOG_TYPES[name]))
    return F.coalesce(ok, F.lit(False))


def typed_rows(classified: DataFrame) -> DataFrame:
    """Valid lines as typed impression rows with source, file_name and line_no."""
    valid = classified.where(F.col("kind") == "valid")
    is_test = F.col("file_name").startswith("test_")
    cols = []
    for name in LOG_COLUMNS:
        v = F.col(f"_v_{name}").try_cast(LOG_TYPES[name])
        if name == "is_trade":
            v = F.when(~is_test, v)
        cols.append(v.alias(name))
    source = F.when(is_test, "test").when(F.col("file_name").startswith("train_"), "train")
    return valid.select(*cols, source.alias("source"), "file_name", "line_no")


def ingest(lines: DataFrame) -> DataFrame:
    """One typed row per impression id; the smallest (file_name, line_no) wins."""
    rows = typed_rows(classify_lines(lines))
    return keep_first(rows, KEY, [F.col("file_name").asc(), F.col("line_no").asc()])


def quarantine(lines: DataFrame) -> DataFrame:
    """Every rejected line with its reason ('field_count' before 'bad_value')."""
    return (classify_lines(lines).where(F.col("kind") == "rejected")
            .select("file_name", "line_no", "line", "reason"))


def file_summary(lines: DataFrame) -> DataFrame:
    """Per file: lines, headers, blanks, valid, rejected, repeated, received_at."""
    c = classify_lines(lines)
    first_seen = lines.groupBy("file_name", "line").agg(F.min("line_no").alias("_first_no"))
    c = c.join(first_seen, ["file_name", "line"])
    repeated = (F.col("kind").isin("valid", "rejected")) & (F.col("line_no") > F.col("_first_no"))
    return c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("kind") == "header", 1)).alias("headers"),
        F.count(F.when(F.col("kind") == "blank", 1)).alias("blanks"),
        F.count(F.when(F.col("kind") == "valid", 1)).alias("valid"),
        F.count(F.when(F.col("kind") == "rejected", 1)).alias("rejected"),
        F.count(F.when(repeated, 1)).alias("repeated"),
        F.min("received_at").alias("received_at"))

"""Remove passages of lines that an earlier document, or an earlier place, already holds.

Every run of ``width`` consecutive lines is one window.  A window that occurs more than
once in the corpus stays at its first place (smallest document id, then position); the
lines it covers anywhere else are removed, overlapping windows being merged first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklog.llm.row_keys import with_row_key
from clicklog.session import cut_lineage
from clicklog.sources.tables import read_table


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def line_windows(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """One row (id, pos, h1, h2) per window of ``width`` lines that isn't wholly blank.

    Two hashes of different families (96 bits) identify a window's text.
    """
    lines = docs.select(F.col(id_col).alias("id"), _lines(F.col(text_col)).alias("lines"))
    # An outer explode: a plain one adds a filter that splits the text again for every window.
    return lines.selectExpr("id", f"""explode_outer(filter(transform(
            CASE WHEN size(lines) >= {width} THEN sequence(0, size(lines) - {width}) END,
            p -> struct(p AS pos, slice(lines, p + 1, {width}) AS part)),
            s -> exists(s.part, l -> trim(l) != ''))) AS w""").where("w IS NOT NULL").selectExpr(
        "id", "w.pos AS pos", "xxhash64(w.part) AS h1", "hash(w.part) AS h2")


def later_windows(windows: DataFrame) -> DataFrame:
    """The windows (id, pos) whose text also starts at an earlier place.

    First places come from an aggregate that is combined before the shuffle, so a window
    that half the corpus shares is still one small row per task.
    """
    # Written first: only a join of plain inputs can be split where one passage is very common.
    first = cut_lineage(windows.groupBy("h1", "h2")
                        .agg(F.min(F.struct("id", "pos")).alias("first"), F.max(F.struct("id", "pos")).alias("last"))
                        .where("first != last").drop("last"))
    return windows.join(first, ["h1", "h2"]).where("struct(id, pos) != first").select("id", "pos")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        width: int = 3) -> DataFrame:
    """``docs`` with repeated passages cut from the text, and columns ``n_lines`` and ``n_removed``.

    * A document of fewer than ``width`` lines has no window and stays as it is.
    * A null text stays null with zero lines; an empty text is one empty line.
    * Windows of blank lines only are never judged.
    * Rows with the same id, or with none, are documents of their own: null comes first, and rows
      of one id follow each other in an order that follows from their content.
    * Existing columns named ``n_lines`` or ``n_removed`` are replaced; all others are kept.
    """
    docs = with_row_key(docs, id_col, "__row")
    starts = (later_windows(line_windows(docs, "__row", text_col, width))
              .groupBy("id").agg(F.sort_array(F.collect_set("pos")).alias("p")))
    spans = starts.selectExpr("id AS __id", f"filter(p, (x, i) -> i = 0 OR x - get(p, i - 1) > {width}) AS a", f"""
            transform(filter(p, (x, i) -> i = size(p) - 1 OR get(p, i + 1) - x > {width}), x -> x + {width - 1}) AS b
        """).select("__id", F.arrays_zip("a", "b").alias("__spans"))
    kept = F.when(F.col("__spans").isNull(), F.col(text_col)).otherwise(F.array_join(
        F.filter(_lines(F.col(text_col)),
                 lambda _, i: ~F.exists(F.col("__spans"), lambda s: i.between(s["a"], s["b"]))), "\n"))
    removed = F.coalesce(F.expr("aggregate(__spans, 0L, (n, s) -> n + s.b - s.a + 1)"), F.lit(0).cast("long"))
    count = F.coalesce(F.size(_lines(F.col(text_col))), F.lit(0)).cast("long")
    n_lines = F.when(F.col(text_col).isNull(), F.lit(0).cast("long")).otherwise(count)
    return (docs.join(spans, F.col("__row") == F.col("__id"), "left")
            .withColumns({"n_lines": n_lines, "n_removed": removed, text_col: kept})
            .drop("__row", "__id", "__spans"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its repeated three-line passages removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")

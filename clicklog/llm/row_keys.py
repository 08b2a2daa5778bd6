"""Tell rows apart whose id doesn't."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklog.session import cut_lineage


def has_unique_ids(docs: DataFrame, id_col: str) -> bool:
    """Whether no id is null or repeated."""
    return not docs.groupBy(id_col).count().where((F.col("count") > 1) | F.col(id_col).isNull()).count()


def numbered(docs: DataFrame, id_col: str, into: str) -> DataFrame:
    """``docs`` with the number of each row in column ``into``: by id (null first), then by a hash of all columns.

    Only rows that are equal throughout could change places.
    """
    ordered = docs.orderBy(id_col, F.xxhash64(*docs.columns))
    # Written down: a second evaluation could number the rows differently.
    return cut_lineage(ordered.withColumn(into, F.monotonically_increasing_id()))


def with_row_key(docs: DataFrame, id_col: str = "doc_id", into: str = "row") -> DataFrame:
    """``docs`` with a column ``into``, never null, that no two rows share and that sorts like the id."""
    return docs.withColumn(into, F.col(id_col)) if has_unique_ids(docs, id_col) else numbered(docs, id_col, into)


def for_each_row(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``operator`` makes of ``docs``; it needs unique ids in column ``id`` and returns them with its results.

    Where they aren't unique, it gets the rows' numbers instead, and the ids are put back afterwards.
    """
    if has_unique_ids(docs, "id"):
        return operator(docs)
    rows = numbered(docs, "id", "row")
    done = operator(rows.drop("id").withColumnRenamed("row", "id"))
    return done.withColumnRenamed("id", "row").join(rows.select("id", "row"), "row").select(done.columns)

"""Join helpers: left joins of per-key aggregates back onto the impression rows.

The wide side is never broadcast.  An aggregate side is broadcast only when its
size is known to be under a row bound -- measured with one HyperLogLog pass or
known exactly -- and is otherwise shuffle-joined, where adaptive execution
splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Aggregate sides up to this many rows are broadcast (a few tens of MB of longs).
BROADCAST_ROWS = 2_000_000
# Slack over a HyperLogLog estimate (its relative error is about 5 %).
HLL_SLACK = 1.15


def estimate_distinct(df: DataFrame, key_sets: dict[str, list[str]]) -> dict[str, int]:
    """Estimated distinct (non-null) key combinations per named key set, in one pass."""
    aggs = []
    for name, cols in key_sets.items():
        present = F.lit(True)
        for c in cols:
            present = present & F.col(c).isNotNull()
        h = F.xxhash64(*cols) if len(cols) > 1 else F.col(cols[0])
        aggs.append(F.approx_count_distinct(F.when(present, h)).alias(name))
    row = df.agg(*aggs).collect()[0]
    return {name: int(row[name]) for name in key_sets}


def maybe_broadcast(side: DataFrame, estimated_rows: int | None, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``side`` when its (estimated) row count is under ``limit``."""
    if estimated_rows is not None and estimated_rows * HLL_SLACK <= limit:
        return F.broadcast(side)
    return side


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` treating null equal to null; keeps the left key columns."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond: Column | None = None
    for k in keys:
        e = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = e if cond is None else cond & e
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])

"""Standardisation with population statistics (fit on one frame, apply to any)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_standardizer(df: DataFrame, columns: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population deviation of each column over its non-null values (one aggregate row)."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = df.agg(*aggs).collect()[0]
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in columns}


def standardize(df: DataFrame, stats: dict[str, tuple[float | None, float | None]],
                suffix: str = "_z") -> DataFrame:
    """Add ``<col><suffix>`` = (x - mean) / deviation; null stays null, zero deviation gives null."""
    cols = []
    for c, (mean, dev) in stats.items():
        if mean is None or dev is None or dev == 0:
            cols.append(F.lit(None).cast("double").alias(c + suffix))
        else:
            cols.append(((F.col(c).cast("double") - F.lit(mean)) / F.lit(dev)).alias(c + suffix))
    return df.select("*", *cols)

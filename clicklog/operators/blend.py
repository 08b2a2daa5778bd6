"""Weights for averaging several scores, and a rising correction of one score, fitted to labels.

Both fits run as aggregates over the scored rows; only sums over all rows, one per score or pair
of scores, and the corner points of the correction come to the driver.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklog.operators.evaluate import EPS

# Shares of a step that are tried together; the best one is taken.
STEPS = [0.0] + [2.0**-k for k in range(30)]


def weighted(scores: str, weights: np.ndarray) -> Column:
    """The mean of an array column under fixed weights."""
    return reduce(add, [F.get(F.col(scores), i) * float(w) for i, w in enumerate(weights)])


def _right(weights: np.ndarray) -> Column:
    """The probability that the blend gave to what happened."""
    p = F.least(F.greatest(weighted("scores", weights), F.lit(EPS)), F.lit(1 - EPS))
    return F.when(F.col("label") == 1, p).otherwise(1 - p)


def blend_weights(rows: DataFrame, size: int, most_steps: int = 100, gain: float = 1e-13) -> np.ndarray:
    """Weights >= 0 that sum to 1 and give the weighted mean of ``scores`` the smallest log-loss.

    ``rows`` has columns scores (``size`` numbers from 0 to 1, none null) and label; without rows,
    weights are equal.  Newton steps on the weights that are free to move; a weight that reaches
    0 is held there until the slope draws it back.
    """
    weights = np.full(size, 1 / size)
    each = [F.when(F.col("label") == 1, F.get("scores", i)).otherwise(1 - F.get("scores", i)) for i in range(size)]
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    for _ in range(most_steps):
        inside = _right(weights)
        sums = rows.agg(*[F.avg(each[i] / inside) for i in range(size)],
                        *[F.avg(each[i] / inside * (each[j] / inside)) for i, j in pairs]).head()
        if sums[0] is None:
            break
        slope, curve = -np.array(sums[:size], float), np.zeros((size, size))
        for (i, j), value in zip(pairs, sums[size:]):
            curve[i, j] = curve[j, i] = value
        free = np.flatnonzero((weights > 0) | (slope < slope @ weights))
        equations = np.zeros((len(free) + 1, len(free) + 1))
        equations[:-1, :-1], equations[-1, :-1], equations[:-1, -1] = curve[np.ix_(free, free)], 1, 1
        step = np.zeros(size)
        step[free] = np.linalg.lstsq(equations, np.r_[-slope[free], 0], rcond=None)[0][:-1]
        step[(weights == 0) & (step < 0)] = 0
        step -= np.where(weights > 0, weights, 0) * step.sum()
        falling = step < 0
        reach = min(1.0, (weights[falling] / -step[falling]).min()) if falling.any() else 1.0
        options = [np.maximum(weights + reach * share * step, 0) for share in STEPS]
        options = [w / w.sum() for w in options]
        losses = rows.agg(*[F.avg(-F.log(_right(w))) for w in options]).head()
        best = int(np.argmin(losses))
        if losses[0] - losses[best] <= gain:
            break
        weights = np.where(options[best] < 1e-12, 0, options[best])
        weights /= weights.sum()
    return weights


def rising_fit(rows: DataFrame) -> IsotonicRegressionModel | None:
    """The non-decreasing function of ``score`` nearest to ``label``; None without rows."""
    rows = rows.select(F.col("score").cast("double").alias("score"), F.col("label").cast("double").alias("label"))
    return None if rows.isEmpty() else IsotonicRegression(featuresCol="score", labelCol="label").fit(rows)

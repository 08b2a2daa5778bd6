"""Blending, calibration, the scoreboard of a stream, drift and the reader of large log files, against brute force."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from clicklog.operators import blend
from clicklog.plans import reports, scoring
from clicklog.streaming import jobs
from clicklog.streaming.scoreboard import ScoreboardSink


def log_loss(label: float, p: float) -> float:
    p = min(max(p, 1e-15), 1 - 1e-15)
    return -math.log(p if label else 1 - p)


@pytest.mark.parametrize("useless", [0, 1])
def test_blend_is_as_good_as_a_fine_grid(spark, useless):
    rng = np.random.default_rng(useless)
    truth = rng.uniform(0.02, 0.6, 400)
    label = rng.random(400) < truth
    scores = np.clip(truth[:, None] + rng.normal(0, [0.1, 0.2, 0.15], (400, 3)), 0, 1)
    if useless:
        scores[:, 1] = 1 - label  # always wrong: its weight must be 0
    rows = spark.createDataFrame([(s.tolist(), int(y)) for s, y in zip(scores, label)], "scores array<double>, label int")
    mean = lambda w: np.mean([log_loss(y, p) for y, p in zip(label, scores @ w)])
    grid = min(mean(np.array([a, b, 100 - a - b]) / 100) for a in range(101) for b in range(101 - a))
    weights = blend.blend_weights(rows, 3)
    assert weights.min() >= 0 and math.isclose(weights.sum(), 1) and grid - 1e-3 < mean(weights) <= grid + 1e-9
    assert blend.blend_weights(rows.limit(0), 3).tolist() == [1 / 3] * 3


def test_blended_submission_beats_every_run(spark, odd, scratch):
    out = {r.instance_id: r.predicted_score for r in scoring.blended_submission(spark, odd, scratch).collect()}
    report = spark.read.json(f"{scratch}/weights").collect()
    weights = {r.run_id: r.weight for r in report}
    scores = scoring.usable_scores(spark, odd)
    by_id: dict = {}
    for r in scores.collect():
        by_id.setdefault(r.instance_id, {})[r.run_id] = r.score
    for i, score in out.items():
        own = by_id.get(i, {})
        mean = sum(own.values()) / len(own) if own else 0
        assert math.isclose(score, sum(w * own.get(run, mean) for run, w in weights.items()), abs_tol=1e-12)
    labels = {r.instance_id: r.label for r in scoring.holdout_labels(spark, odd).collect()}
    fitted = [i for i in by_id if i in labels]
    for run in weights:
        single = [log_loss(labels[i], by_id[i].get(run, sum(by_id[i].values()) / len(by_id[i]))) for i in fitted]
        assert report[0].log_loss <= np.mean(single)


def test_calibrated_scores_rise_and_fit_better(spark, odd, scratch):
    rows = scoring.calibrated_submission(spark, odd, scratch).where("raw_score IS NOT NULL").orderBy("run_id", "raw_score").collect()
    assert all(a.predicted_score <= b.predicted_score for a, b in zip(rows, rows[1:]) if a.run_id == b.run_id)
    assert all(r.after <= r.before for r in spark.read.json(f"{scratch}/log_loss").collect())


def expected_board(rows: list[tuple], labels: dict) -> list[tuple]:
    out = []
    hour = lambda t: t.replace(minute=0, second=0)
    for run, start in sorted({(r[0], hour(r[3])) for r in rows}):
        current: dict = {}
        for own, i, score, at in rows:
            if own == run and at < start + timedelta(hours=1) and i in labels and score is not None and not math.isnan(score):
                current[i] = max(current.get(i, (at, score)), (at, score))
        losses = [log_loss(labels[i], score) for i, (_, score) in current.items()]
        out.append((run, start, len(losses), round(np.mean(losses), 9) if losses else None))
    return out


@pytest.mark.parametrize("batches", [1, 3])
def test_scoreboard_is_the_same_for_any_order_of_arrival(spark, scratch, batches):
    rng, start = random.Random(batches), datetime(2026, 3, 25, 1)
    labels = {i: i % 2 for i in range(12)}
    rows = [(rng.choice("ab"), rng.randrange(15), rng.choice([None, math.nan, 0.0, 0.2, 0.7, 1.0]),
             start + timedelta(minutes=10 * rng.randrange(40))) for _ in range(150)]
    rows += rows[:20] + [("c", 99, 0.5, start)]
    rng.shuffle(rows)
    sink = ScoreboardSink(scratch, spark.createDataFrame(list(labels.items()), "instance_id long, label int"))
    for n in range(batches):
        some = spark.createDataFrame(rows[n::batches], "run_id string, instance_id long, predicted_score double, submitted_at timestamp")
        sink(some, n)
        sink(some, n)  # a batch that is run again after a restart changes nothing
    got = [(r.run_id, r.hour_start, r.scored, None if r.log_loss is None else round(r.log_loss, 9)) for r in sink.scoreboard(spark).collect()]
    assert sorted(got) == expected_board(rows, labels)


def test_scoreboard_of_the_stream(spark, odd, scratch):
    first, again = (sorted(map(tuple, jobs.run_scoreboard_stream(spark, odd, scratch).collect())) for _ in range(2))
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/score_arrivals.parquet").select("run_id", "instance_id", "predicted_score", "submitted_at").collect()]
    labels = {r.instance_id: r.label for r in scoring.holdout_labels(spark, odd).collect()}
    assert first == again
    assert [(*r[:3], None if r[3] is None else round(r[3], 9)) for r in first] == expected_board(rows, labels)


def test_drift_of_made_up_columns(spark):
    train = spark.createDataFrame([(1, "a"), (1, "-1"), (2, None), (-1, "b")], "n int, t string")
    test = spark.createDataFrame([(1, "a"), (3, "A")], "n int, t string")
    got = {r.column_name: tuple(r)[1:] for r in reports.value_drift(train, test, ["n", "t"]).collect()}
    assert got == {"n": (0.25, 0.0, 2, 2, 0.5, 0.5), "t": (0.5, 0.0, 2, 2, 0.5, 0.75)}
    none = {r.column_name: tuple(r)[1:] for r in reports.value_drift(train, test.limit(0), ["n", "t"]).collect()}
    assert none["n"] == (0.25, None, 2, 0, None, None)


def test_drift_laws(spark, odd):
    rows = reports.train_test_drift_report(spark, odd).collect()
    assert len(rows) == 23 and all(0 <= r.unseen_share <= r.distance <= 1 for r in rows)

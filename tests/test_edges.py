"""Hand-made frames for edge cases: lists, bins, crosses, flags, gaps, history, ranks, encoders."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from clicklog.functions.timeparts import hour_bucket_cv
from clicklog.operators.counts import CountFamily, count_ratio
from clicklog.operators.dedupe import dedupe_by_key, upsert_impressions
from clicklog.operators.history import click_gaps, history_counts
from clicklog.operators.ranking import global_rank, ntile_from_rank, rank_within_groups, running_total


def test_hour_bucket_cv(spark):
    df = spark.range(24).select(F.col("id").cast("int").alias("h"))
    got = {r["h"]: r["b"] for r in df.select("h", hour_bucket_cv("h").alias("b")).collect()}
    assert got[1] == 2 and got[2] is None and got[0] == 1 and got[12] == 4 and got[20] == 3


def test_gaps_with_ties_and_single_rows(spark):
    rows = [(1, 1, 10, 7), (2, 1, 7, 7), (3, 1, 7, 7), (4, 1, 30, 7), (5, 2, 50, 8)]
    df = spark.createDataFrame(rows, "instance_id long, user_id long, context_timestamp long, item_id long")
    got = {r["instance_id"]: tuple(r)[1:] for r in click_gaps(df, keys=("user_id",)).collect()}
    # order by (ts, id): 2(7), 3(7), 1(10), 4(30)
    assert got[2] == (-1, 0, -1)
    assert got[3] == (0, 3, 0)
    assert got[1] == (3, 20, -3)
    assert got[4] == (20, -1, -20)
    assert got[5] == (-1, -1, -1)


def test_gaps_cross_time_buckets(spark):
    hour = 3600
    rows = [(1, 1, 0), (2, 1, 5 * hour + 1), (3, 1, 5 * hour + 2), (4, 1, 20 * hour)]
    df = spark.createDataFrame(rows, "instance_id long, user_id long, context_timestamp long")
    got = {r["instance_id"]: (r["user_id_lasttime_diff"], r["user_id_nexttime_diff"])
           for r in click_gaps(df, keys=("user_id",)).collect()}
    assert got == {1: (-1, 5 * hour + 1), 2: (5 * hour + 1, 1), 3: (1, 15 * hour - 2), 4: (15 * hour - 2, -1)}


def test_gaps_null_keys_and_brute_force(spark):
    hour = 3600
    # Many rows with a null user (a common null must not link rows), repeated times, two keys.
    rows = [(i, None if i % 3 == 0 else i % 4, (i * 7919) % (30 * hour), None if i % 5 == 0 else i % 6)
            for i in range(1, 80)]
    df = spark.createDataFrame(rows, "instance_id long, user_id long, context_timestamp long, item_id long")
    got = {r["instance_id"]: tuple(r)[1:] for r in click_gaps(df).collect()}

    def gaps(k):
        out = {}
        for i, *_ in rows:
            row = rows[i - 1]
            if row[k] is None:
                out[i] = (-1, -1, -1)
                continue
            same = sorted((r[2], r[0]) for r in rows if r[k] == row[k])
            pos = same.index((row[2], i))
            prev = row[2] - same[pos - 1][0] if pos > 0 else -1
            nxt = same[pos + 1][0] - row[2] if pos + 1 < len(same) else -1
            out[i] = (prev, nxt, -prev if pos > 0 else -1)
        return out

    users, items = gaps(1), gaps(3)
    expected = {i: (users[i][0], items[i][0], users[i][1], items[i][1], users[i][2], items[i][2]) for i in users}
    assert got == expected


def test_history_counts_gate_and_zero(spark):
    day = 86400
    base = 1773705600  # 2026-03-17 00:00:00 UTC
    rows = [(1, 7, base + 1 * day), (2, 7, base + 2 * day), (3, 7, base + 2 * day + 5), (4, 7, base + 4 * day),
            (5, 8, base + 9 * day)]
    df = spark.createDataFrame(rows, "instance_id long, user_id long, context_timestamp long")
    prev = {r[0]: r[1] for r in history_counts(df, {"user_id": "c"}, "prev").collect()}
    before = {r[0]: r[1] for r in history_counts(df, {"user_id": "c"}, "before").collect()}
    # days: 18, 19, 19, 21, 26 -> day 18 and 26 are outside the gate
    assert prev == {1: None, 2: 1, 3: 1, 4: 0, 5: None}
    assert before == {1: None, 2: 1, 3: 1, 4: 3, 5: None}


def test_count_ratio_null_rule(spark):
    rows = [(1, 1, 10), (2, 1, 10), (3, 1, None), (4, None, 10), (5, 2, 20)]
    df = spark.createDataFrame(rows, "instance_id long, k long, c long")
    got = {r[0]: (r[1], r[2]) for r in count_ratio(df, [CountFamily("k", "t", ("c",))]).collect()}
    assert got[1] == (2, 2 / 3) and got[2] == (2, 2 / 3)
    assert got[3] == (None, None) and got[4] == (None, None) and got[5] == (1, 1.0)


def test_count_ratio_same_for_broadcast_and_shuffled_pairs(spark):
    # A hot key (k=1 holds most rows), null keys and null columns, two families.
    rows = [(i, 1 if i % 5 else 2, i % 3 if i % 7 else None, i % 4, None if i % 11 == 0 else i % 6)
            for i in range(1, 61)]
    df = spark.createDataFrame(rows, "instance_id long, k long, c long, j long, d long")
    fams = [CountFamily("k", "t", ("c", "d")), CountFamily("j", "u", ("c", "d", "k"))]
    results = []
    for bound in (10 ** 6, 5, 0):
        got = count_ratio(df, fams, broadcast_rows=bound)
        assert got.columns[0] == "instance_id" and got.count() == 60
        results.append(sorted(tuple(r) for r in got.collect()))
    assert results[0] == results[1] == results[2]
    by_id = {r[0]: r for r in results[0]}
    # Row 1: k=1, c=1; brute force over the frame.
    same_k = [r for r in rows if r[1] == 1]
    expect = sum(1 for r in same_k if r[2] == 1)
    assert by_id[1][1] == expect and math.isclose(by_id[1][2], expect / len(same_k))


def test_dedupe_precedence(spark):
    cols = "instance_id long, context_timestamp long, context_page_id int, is_trade int, x string"
    df = spark.createDataFrame([(1, 5, 2, 1, "a"), (1, 5, 1, 1, "b"), (1, 4, 9, 0, "c"), (2, 1, 1, None, "d"),
                                (2, 1, 1, 0, "e")], cols)
    got = {r[0]: r["x"] for r in dedupe_by_key(df).collect()}
    assert got == {1: "c", 2: "e"}
    stacked = df.withColumn("source", F.lit("test")).unionByName(
        spark.createDataFrame([(1, 9, 9, 1, "t")], cols).withColumn("source", F.lit("train")))
    once = upsert_impressions(stacked)
    assert {r[0]: r["x"] for r in once.collect()} == {1: "t", 2: "e"}
    twice = upsert_impressions(stacked.unionByName(once))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_global_rank_and_ntile(spark):
    df = spark.range(0, 1003, 1, 7).select((F.col("id") * 7 % 1003).alias("v"))
    ranked = global_rank(df, ["v"], partitions=5)
    assert all(r["v"] == r["rank"] for r in ranked.collect())
    sizes = spark.createDataFrame([(r, 12) for r in range(12)], "r long, n long")
    blocks = [x[0] for x in sizes.select(ntile_from_rank("r", "n", 5)).collect()]
    assert blocks == [1, 1, 1, 2, 2, 2, 3, 3, 4, 4, 5, 5]


def test_running_total_spans_partitions(spark):
    df = spark.range(0, 500, 1, 4).select((F.col("id") % 2).alias("g"), "id", F.lit(1).alias("one"))
    out = running_total(df, ["g"], ["id"], ["one"], partitions=6)
    for r in out.collect():
        assert r["one_cum"] == r["id"] // 2 + 1


def test_rows_of_a_large_group_stay_spread(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a table too large for Spark to decide by itself
    try:
        ranked = rank_within_groups(spark.range(4000).withColumn("g", F.lit(0)), ["g"], ["id"], "r", partitions=4)
        got = ranked.select("id", "r", F.spark_partition_id().alias("at")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert all(row.r == row.id for row in got) and len({row["at"] for row in got}) == 4


def test_rows_move_to_their_key_before_features_are_gathered(spark):
    families = [CountFamily("k", "k", ("a", "b"))]
    df = spark.createDataFrame([(i, i % 3, i % 2, i % 5) for i in range(30)], "instance_id long, k long, a long, b long").localCheckpoint()
    found = count_ratio(df, families)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.index("Generate") < plan.index("Exchange hashpartitioning") and plan.count("Exchange hashpartitioning") == 1
    assert {(r.a_k_cnt, r.b_k_cnt) for r in found.collect()} == {(5, 2)}

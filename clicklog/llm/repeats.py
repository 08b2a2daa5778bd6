"""Find every window of a corpus that occurs more than once, however large the corpus.

A window's anchor is the smallest hash among the short grams it holds, so equal windows share
it.  Neighbouring windows with the same anchor form one passage.  Only passages whose anchor
occurs again are looked at, and equal ones become one row.  Where an anchor has several different
passages, a ``judge`` compares them, wherever they came from; their contents are moved for that, and
no others.  An anchor with very many different passages would be too much for one task: there each
window becomes a passage of its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklog.operators.joins import maybe_broadcast
from clicklog.session import cut_lineage, work_path

ODD = 0x9E3779B97F4A7C15
PLACE_BITS = 24
# Different passages of one anchor that a task compares at once.
MOST_COMPARED = 1000
# Crowded anchors (8 bytes each) that may be broadcast; more are joined by a shuffle.
MOST_BROADCAST = 1_000_000
MIX = np.random.default_rng(1).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# A text as bytes, with where each unit (word or byte) starts and ends.
Units = tuple[bytes, np.ndarray, np.ndarray]


def power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of ODD and of its inverse, modulo 2**64: they move a gram's hash to any place."""
    table = tuple(np.full(n, base, np.uint64) for base in (ODD, pow(ODD, -1, 2**64)))
    for powers in table:
        powers[0] = 1
        np.cumprod(powers, out=powers)
    return table


def passages(data: bytes, starts: np.ndarray, ends: np.ndarray, size: int, gram: int, powers: tuple):
    """(anchor, first, last) arrays: runs of windows of ``size`` units that share an anchor."""
    n = len(starts) - size + 1
    if n < 1:
        return np.zeros((3, 0), np.int64)
    up, down = powers
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(MIX[np.frombuffer(data, np.uint8)] * up[:len(data)], out=sums[1:])
    a, b = starts[:len(starts) - gram + 1], ends[gram - 1:]
    if len(starts) == len(data):  # every byte is a unit: a slice is read faster than single places
        a, b = slice(len(a)), slice(gram, None)
    grams = (sums[b] - sums[a]) * down[a]
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(0xD6E8FEB86659FD93)
    keys = grams & np.uint64(2**64 - 2**PLACE_BITS) | np.arange(len(grams), dtype=np.uint64) & np.uint64(2**PLACE_BITS - 1)
    width, done = size - gram + 1, 1
    while done < width:  # keys[i] becomes the minimum over ever more grams from i on
        step = min(done, width - done)
        keys = np.minimum(keys[:-step], keys[step:])
        done += step
    last = np.append(np.flatnonzero(keys[1:] != keys[:-1]), n - 1)
    return np.stack([(keys[last] >> np.uint64(PLACE_BITS)).astype(np.int64), np.append(0, last[:-1] + 1), last])


def written(table: DataFrame) -> DataFrame:
    """``table`` read back from Parquet files, which take a fraction of a checkpoint's space."""
    path = work_path(table.sparkSession, "passages")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def recurring(found: DataFrame, anchors: DataFrame) -> DataFrame:
    """The passages ``found`` whose anchor occurs more than once in ``anchors``."""
    # Written first: only a join of plain inputs can be split where one anchor has very many rows.
    again = written(anchors.groupBy("anchor").count().where("count > 1").select("anchor"))
    return written(found.join(again, "anchor"))


def kinds_of(places: DataFrame) -> DataFrame:
    """One row for equal passages: (anchor, digest, copies, at), ``at`` being their first place."""
    return places.groupBy("anchor", "digest").agg(F.count("id").alias("copies"), F.min(F.struct("id", "first", "last")).alias("at"))


def in_buckets(docs: DataFrame) -> DataFrame:
    """``docs`` written once, dealt by id, so that joins by id move only their other side."""
    spark, name = docs.sparkSession, f"texts_{uuid.uuid4().hex}"
    docs.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "id").option("path", work_path(spark, "texts")).saveAsTable(name)
    written = spark.table(name)
    # The files stay, and so does what reads them; only the name goes.
    spark.sql(f"DROP TABLE {name}")
    return written


def with_ranges(docs: DataFrame, ranges: DataFrame, how: str = "left") -> DataFrame:
    """``docs``, as made by :func:`in_buckets`, with the arrays of ``ranges``, joined by id."""
    # Hashed, as sorting would order whole texts.
    return docs.join(ranges.hint("shuffle_hash"), "id", how)


def split_crowded(places: DataFrame, kinds: DataFrame, docs: DataFrame, units: Callable[[str | None], Units],
                  size: int) -> tuple[DataFrame, DataFrame]:
    """Both tables with the passages of crowded anchors replaced by their recurring single windows.

    A single window's anchor is its own hash (below zero, unlike all others), so equal windows
    meet as copies and no different ones do.
    """
    crowded = cut_lineage(kinds.where(F.col("kinds") > MOST_COMPARED).select("anchor").distinct())
    n = crowded.count()
    if not n:
        return places, kinds
    crowded = maybe_broadcast(crowded, n, MOST_BROADCAST)

    def single(batches):
        for batch in batches:
            rows = []
            for key, text, runs in zip(batch["id"], batch["text"], batch["runs"]):
                data, starts, ends = units(text)
                for run in runs:
                    for i in range(run["first"], run["last"] + 1):
                        whole = xxhash.xxh3_128_intdigest(data[starts[i]:ends[i + size - 1]])
                        rows.append(((whole >> 65) - 2**63, (whole & 2**64 - 1) - 2**63, key, i, i))
            yield pd.DataFrame(rows, columns=["anchor", "digest", "id", "first", "last"])

    runs = places.join(crowded, "anchor").groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    windows = with_ranges(docs, runs, "inner").select("id", "text", "runs").mapInPandas(single, places.schema)
    windows = recurring(windows, windows)
    return (places.join(crowded, "anchor", "left_anti").unionByName(windows),
            kinds.where(F.col("kinds") <= MOST_COMPARED).unionByName(kinds_of(windows).withColumn("kinds", F.lit(1).cast("long"))))


def repeated_ranges(docs: DataFrame, units: Callable[[str | None], Units], size: int, gram: int,
                    judge: Callable[[list[tuple]], list[tuple[list, list]]], keep_first: bool) -> DataFrame:
    """(id, ranges) for documents with units to remove; ranges are pairs (from, to) of unit numbers.

    ``docs`` has columns id and text and comes from :func:`in_buckets`; no two rows share an id, and none is null.  ``judge`` gets
    an anchor's different passages as tuples (content, copies, id, first) and returns, for each,
    the window offsets to remove wherever the passage occurs, and those to remove everywhere but
    at its first place.  A passage without others at its anchor needs no judge: its copies go, the
    first one only without ``keep_first``.
    """
    key = docs.schema["id"].dataType.simpleString()

    def scan(texts):
        """Each text's units and passages.  They take many times the text's size, so one text is held at a time."""
        powers = power_table(2**16)
        for text in texts:
            own = units(text)
            if len(own[0]) >= len(powers[0]):
                powers = power_table(2 * len(own[0]))
            yield own, passages(*own, size, gram, powers)

    def find_anchors(batches):
        for batch in batches:
            yield pd.DataFrame({"anchor": np.concatenate([np.zeros(0, np.int64), *(run[0] for _, run in scan(batch["text"]))])})

    def find(batches):
        for batch in batches:
            runs, digests = [np.zeros((3, 0), np.int64)], []
            for (data, starts, ends), run in scan(batch["text"]):
                a, b = starts[run[1]].tolist(), ends[run[2] + size - 1].tolist()
                digests += [xxhash.xxh3_64_intdigest(data[i:j]) for i, j in zip(a, b)]
                runs.append(run)
            anchor, first, last = np.concatenate(runs, axis=1)
            yield pd.DataFrame({"anchor": anchor, "digest": np.array(digests, np.uint64).view(np.int64),
                                "id": batch["id"].repeat([r.shape[1] for r in runs[1:]]).to_numpy(), "first": first, "last": last})

    found = docs.mapInPandas(find, f"anchor long, digest long, id {key}, first int, last int")
    anchors = docs.select("text").mapInPandas(find_anchors, "anchor long")
    places = recurring(found, anchors)
    kinds = written(kinds_of(places))
    kinds = written(kinds.join(kinds.groupBy("anchor").agg(F.count("digest").alias("kinds")), "anchor"))
    places, kinds = split_crowded(places, kinds, docs, units, size)

    def read(batches):
        for batch in batches:
            rows = []
            for text, wanted in zip(batch["text"], batch["wanted"]):
                data, starts, ends = units(text)
                rows += [(w["anchor"], w["digest"], w["copies"], w["at"]["id"], w["at"]["first"],
                          data[starts[w["at"]["first"]]:ends[w["at"]["last"] + size - 1]]) for w in wanted]
            yield pd.DataFrame(rows, columns=["anchor", "digest", "copies", "id", "first", "content"])

    wanted = kinds.where("kinds > 1").groupBy(F.col("at.id").alias("id")).agg(F.collect_list(F.struct("anchor", "digest", "copies", "at")).alias("wanted"))
    contents = with_ranges(docs, wanted, "inner").select("text", "wanted").mapInPandas(
        read, f"anchor long, digest long, copies long, id {key}, first int, content binary")

    def compare(batches):
        def rows():
            for batch in batches:
                yield from batch.itertuples(index=False, name=None)

        out = []
        for anchor, own in groupby(rows(), key=lambda r: r[0]):
            own = list(own)
            for row, (always, later) in zip(own, judge([(r[5], r[2], r[3], r[4]) for r in own])):
                if always or later:
                    out.append((anchor, row[1], row[3], row[4], always, later))
            if len(out) > 5000:
                yield pd.DataFrame(out, columns=["anchor", "digest", "fid", "ffirst", "always", "later"])
                out = []
        yield pd.DataFrame(out, columns=["anchor", "digest", "fid", "ffirst", "always", "later"])

    judged = contents.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(
        compare, f"anchor long, digest long, fid {key}, ffirst int, always array<int>, later array<int>")
    # Offsets come as pairs (from, to) in one flat array.
    every, none = "array(0, at.last - at.first)", "cast(array() AS array<int>)"
    alone = kinds.where("kinds = 1 AND copies > 1").selectExpr(
        "anchor", "digest", "at.id AS fid", "at.first AS ffirst", f"{none if keep_first else every} AS always", f"{every if keep_first else none} AS later")
    judged = judged.unionByName(alone)
    cut = places.join(judged, ["anchor", "digest"]).withColumn(
        "o", F.when((F.col("id") == F.col("fid")) & (F.col("first") == F.col("ffirst")), F.col("always"))
        .otherwise(F.concat("always", "later")))
    return (cut.where("size(o) > 0").selectExpr("id", f"transform(o, (x, i) -> first + x + i % 2 * {size}) AS o")
            .groupBy("id").agg(F.flatten(F.collect_list("o")).alias("ranges")))


def offsets(flags) -> list[int]:
    """Runs of true flags as a flat list of (from, to) pairs, both ends included."""
    edges = np.flatnonzero(np.diff(np.r_[0, np.asarray(flags, np.int8), 0]))
    edges[1::2] -= 1
    return edges.tolist()


def covered(ranges, n: int) -> np.ndarray:
    """Which of ``n`` units lie in the ranges (flat pairs; the second end is not included)."""
    change = np.zeros(n + 1, np.int64)
    if ranges is not None:
        pairs = np.asarray(ranges).reshape(-1, 2)
        np.add.at(change, pairs[:, 0], 1)
        np.add.at(change, pairs[:, 1], -1)
    return np.cumsum(change[:-1]) > 0

"""Exact links between embeddings by traversing pairs of cover trees.

Vectors are dealt to the nearest of some sampled centres, in blocks of bounded size.  Each block
is stored once with its cover tree: nested nets with halving radii.  Two blocks are read
together, and compared only if the balls around them come close enough to hold a link; then both
trees are followed from the coarsest net down, and a pair of net points is left as soon as the distance
between them, less how far their descendants reach, rules a link out.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklog.llm.graph import connected_components
from clicklog.llm.row_keys import has_unique_ids, numbered
from clicklog.session import cut_lineage
from clicklog.sources.tables import read_table

# Bytes of vectors in a block at least and at most; in between, there are about BLOCKS of them.
BLOCK_BYTES, MOST_BLOCK_BYTES, BLOCKS = 4_000_000, 32_000_000, 48
# Centres at most, whatever the number of vectors.
CENTRES = 256
RADII = (0.5, 0.25)
TILE = 1024


class Tree(NamedTuple):
    """Unit vectors in tree order.  A node is its first vector and those up to the next node's.

    ``starts`` holds for each level, from the root to single vectors, where its nodes begin;
    ``reach`` the distance from each node's first vector to its farthest one.
    """

    x: np.ndarray
    starts: list[np.ndarray]
    reach: list[np.ndarray]


def unit(vectors: list | np.ndarray) -> np.ndarray:
    """Vectors of one length as rows of length 1; none may overflow on the way."""
    x = np.array(vectors, float)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def net(x: np.ndarray, radius: float) -> np.ndarray:
    """For each vector the number of a net point within ``radius``; a net point comes before those it covers."""
    least, centres, own = 1 - radius**2 / 2, [], np.zeros(len(x), np.int64)
    for at in range(0, len(x), TILE):
        part, free = x[at:at + TILE], np.ones(min(TILE, len(x) - at), bool)
        if centres:
            dots = part @ x[centres].T
            own[at:at + TILE], free = dots.argmax(1), dots.max(1) < least
        left = np.flatnonzero(free)
        near, free = part[left] @ part[left].T >= least, np.ones(len(left), bool)
        for i in range(len(left)):
            if free[i]:
                covered = free & near[i]
                covered[i] = True
                own[at + left[covered]] = len(centres)
                centres.append(at + left[i])
                free &= ~covered
    return own


def cover_tree(x: np.ndarray) -> tuple[np.ndarray, Tree]:
    """The tree of some unit vectors, and their order in it."""
    order, starts = np.arange(len(x)), [np.zeros(1, np.int64)]
    for radius in RADII:
        below = []
        for a, b in zip(starts[-1].tolist(), [*starts[-1][1:].tolist(), len(x)]):
            if b - a > 1:
                own = net(x[order[a:b]], radius)
                rank = np.argsort(own, kind="stable")
                order[a:b] = order[a:b][rank]
                below += (a + np.searchsorted(own[rank], np.arange(own.max() + 1))).tolist()
            else:
                below.append(a)
        starts.append(np.array(below))
    starts.append(np.arange(len(x)))
    x = x[order]
    reach = []
    for start in starts:
        first = np.repeat(start, np.diff(start, append=len(x)))
        reach.append(np.maximum.reduceat(np.linalg.norm(x - x[first], axis=1), start))
    return order, Tree(x, starts, reach)


def linked(a: Tree, b: Tree, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(rows, columns, which of their pairs have at least this cosine), with every linked pair once.

    For a tree with itself each pair comes both ways round, and no vector with itself.
    """
    far, last = np.sqrt(2 - 2 * cosine) + 1e-6, len(a.starts) - 1
    # Nodes are followed if 2 - 2 x.y <= (far + reach of x + reach of y)^2: one product of longer vectors.
    ones = np.ones_like
    left = [np.c_[2 * a.x[s], (far + r)**2, 2 * (far + r), ones(r)].astype("f4") for s, r in zip(a.starts, a.reach)]
    right = [np.c_[b.x[s], ones(r), r, r**2].astype("f4") for s, r in zip(b.starts, b.reach)]
    first_a, first_b = ([np.searchsorted(below, [*s, len(t.x)]) for s, below in zip(t.starts, t.starts[1:])] for t in (a, b))

    def follow(level: int, rows: np.ndarray, cols: np.ndarray):
        for at in range(0, len(rows), TILE):
            some = rows[at:at + TILE]
            if level == last:
                hit = a.x[some] @ b.x[cols].T >= cosine
                yield some, cols, hit & (some[:, None] != cols) if a is b else hit
                continue
            near = left[level][some] @ right[level][cols].T >= 2 - 1e-4
            if a is b:  # a single vector has nobody to meet in its own node
                near &= (some[:, None] != cols) | (np.diff(a.starts[level], append=len(a.x))[some] > 1)[:, None]
            for i in np.flatnonzero(near.any(1)):
                below = [np.arange(first_b[level][c], first_b[level][c + 1]) for c in cols[near[i]]]
                yield from follow(level + 1, np.arange(*first_a[level][some[i]:some[i] + 2]), np.concatenate(below))

    yield from follow(0, np.zeros(1, np.int64), np.zeros(1, np.int64))


def links_between(a: Tree, b: Tree, copies_a: np.ndarray, copies_b: np.ndarray,
                  cosine: float) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """How many vectors each of a's and of b's links with, and as few links (i, j) as connect all that are connected.

    In the links, b's vectors are numbered after a's, unless both are the same tree.
    """
    shift = 0 if a is b else len(a.x)
    group = np.arange(shift + len(b.x))
    degree_a, degree_b, kept = np.zeros(len(a.x)), np.zeros(len(b.x)), []
    for rows, cols, hit in linked(a, b, cosine):
        if not hit.any():
            continue
        degree_a[rows] += hit @ copies_b[cols]
        if a is not b:
            degree_b[cols] += copies_a[rows] @ hit
        # Every row and column joins the first one of another group, until none is left.
        while (apart := hit & (group[rows][:, None] != group[shift + cols])).any():
            i, j = np.flatnonzero(apart.any(1)), np.flatnonzero(apart.any(0))
            for u, v in zip(np.r_[rows[i], rows[apart[:, j].argmax(0)]].tolist(),
                            (shift + np.r_[cols[apart[i].argmax(1)], cols[j]]).tolist()):
                if group[u] != group[v]:
                    kept.append((u, v))
                    group[group == group[v]] = group[u]
    return degree_a, degree_b, kept


def packed(x: np.ndarray, tree: Tree) -> bytes:
    """``tree`` with the given vectors, in its order, in place of the unit vectors: these can take twice the room."""
    return pickle.dumps((x, tree.starts, tree.reach))


def unpacked(data: bytes) -> Tree:
    x, starts, reach = pickle.loads(data)
    return Tree(unit(x), starts, reach)


def planted_blocks(same: DataFrame) -> DataFrame:
    """(block, dim, middle, radius, ids, copies, tree) from different vectors (first, copies, v), each block in its own partition."""
    size = same.agg(F.sum(F.size("v") * 8.0).alias("bytes")).first()["bytes"] or 0
    most = max(BLOCK_BYTES, min(MOST_BLOCK_BYTES, size / BLOCKS))
    number = int(min(CENTRES, max(1, size // most)))
    centres: dict[int, list] = {}
    for r in same.orderBy(F.xxhash64("first"), "first").limit(number).collect():
        centres.setdefault(len(r.v), []).append(r.v)
    centres = {dim: unit(own) for dim, own in centres.items()}

    def nearest(vectors: pd.Series) -> pd.Series:
        cell, dims = np.zeros(len(vectors), np.int32), vectors.map(len).to_numpy()
        for dim, own in centres.items():
            if (dims == dim).any():
                cell[dims == dim] = (unit(vectors[dims == dim].tolist()) @ own.T).argmax(1)
        return pd.Series(cell)

    def plant(batches):
        rows = list(batches)
        if not sum(map(len, rows)):
            return
        rows = pd.concat(rows)
        given = np.array(rows["v"].tolist())
        order, tree = cover_tree(unit(given))
        middle = tree.x.mean(0)
        yield pd.DataFrame({"block": rows["block"].iloc[:1].to_numpy(), "dim": [len(middle)], "middle": [middle],
                            "radius": [np.linalg.norm(tree.x - middle, axis=1).max()], "ids": [rows["first"].to_numpy()[order]],
                            "copies": [rows["copies"].to_numpy()[order]], "tree": [packed(given[order], tree)]})

    cells = same.withColumns({"dim": F.size("v"), "cell": F.pandas_udf(nearest, "int")("v")})
    # A cell with many vectors is cut into parts; the table has at most CENTRES rows for a length of vectors.
    parts = cells.groupBy("dim", "cell").agg(F.ceil(F.count("*") * F.col("dim") * 8 / most).cast("int").alias("parts")).collect()
    ends = np.cumsum([0, *(r.parts for r in parts)]).tolist()
    places = same.sparkSession.createDataFrame([(*r, end) for r, end in zip(parts, ends)], "dim int, cell int, parts int, start int")
    dealt = cells.join(F.broadcast(places), ["dim", "cell"]).select(
        F.expr("CAST(start + pmod(xxhash64(first), parts) AS int)").alias("block"), "first", "copies", "v")
    return cut_lineage(dealt.repartitionById(max(1, ends[-1]), "block").mapInPandas(
        plant, "block int, dim int, middle array<double>, radius double, ids array<long>, copies array<long>, tree binary"))


def links_of_unique_ids(rows: DataFrame, cosine: float) -> DataFrame:
    """(id, n_links, component) from (id, v)."""
    good = (F.size("v") > 0) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists("v", lambda x: x != 0)
    # Equal vectors meet by 128 bits of hash, so that whole vectors move only once for each different one.
    rows = rows.withColumn("same", F.when(good, F.struct(F.xxhash64(F.size("v"), "v").alias("x"), F.xxhash64("v", F.size("v")).alias("y"))))
    same = cut_lineage(rows.where("same IS NOT NULL").groupBy("same")
                       .agg(F.min("id").alias("first"), F.count("id").alias("copies"), F.first("v").alias("v")))
    planted = planted_blocks(same)

    def compare(batches):
        for batch in batches:
            for row in batch.to_dict("records"):
                a = unpacked(row["tree"])
                b = a if row["block"] == row["other_block"] else unpacked(row["other_tree"])
                degree_a, degree_b, links = links_between(a, b, row["copies"], row["other_copies"], cosine)
                ids = row["ids"] if a is b else np.r_[row["ids"], row["other_ids"]]
                degree = degree_a if a is b else np.r_[degree_a, degree_b]
                ends, some = np.array(links, np.int64).reshape(-1, 2), degree > 0
                yield pd.DataFrame({"a": np.r_[ids[ends[:, 0]], ids[some]], "b": np.r_[ids[ends[:, 1]], ids[some]],
                                    "n": np.r_[np.zeros(len(ends)), degree[some]].astype(np.int64)})

    apart = F.sqrt(F.aggregate(F.zip_with("middle", "other_middle", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, d: s + d))
    near = ((F.col("dim") == F.col("other_dim")) & (F.col("block") <= F.col("other_block"))
            & (apart <= F.col("radius") + F.col("other_radius") + float(np.sqrt(2 - 2 * cosine)) + 1e-6))
    # Each task reads two written blocks: a shuffle would store every block once for each one it meets.
    pairs = planted.hint("shuffle_replicate_nl").join(planted.select([F.col(c).alias(f"other_{c}") for c in planted.columns]), near)
    found = cut_lineage(pairs.mapInPandas(compare, "a long, b long, n long").coalesce(
        4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    groups = connected_components(found.where("a != b").select("a", "b"))
    degree = found.where("a = b").groupBy("a").agg(F.sum("n").alias("n"))
    classes = (same.select("same", "first", "copies").join(degree.withColumnRenamed("a", "first"), "first", "left")
               .join(groups.withColumnRenamed("id", "first"), "first", "left")
               .select("same", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "first").alias("component")))
    return (rows.select("id", "same").join(classes, "same", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component")))


def embedding_links(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    cosine: float = 0.95) -> DataFrame:
    """(id, n_links, component) for every row: its direct links, and the smallest id it is connected to.

    Equal vectors are compared once.  Vectors that are null, empty, zero or hold null or
    non-finite parts link with nothing, and so do vectors of different length.  Rows that share
    an id, or have none, are vectors of their own; a null id counts as the smallest.  Other
    columns are not read.
    """
    kind = "array<float>" if dict(vectors.dtypes)[vector_col] == "array<float>" else "array<double>"
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(kind).alias("v"))
    if has_unique_ids(rows, "id"):
        return links_of_unique_ids(rows, cosine)
    given = numbered(rows, "id", "row")
    done = links_of_unique_ids(given.selectExpr("row AS id", "v"), cosine).selectExpr("id AS row", "n_links", "component AS top")
    return (done.join(given.select("row", "id"), "row")
            .join(given.selectExpr("row AS top", "id AS component"), "top").select("id", "n_links", "component"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per embedding: its near duplicates, their group, and whether it is the one to keep."""
    return embedding_links(read_table(spark, data_dir, "embeddings")).select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"))

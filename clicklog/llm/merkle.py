"""Merkle tree over a table: one digest for everything, and a short proof for each row.

Rows are leaves in the order of their ids, one tree per group; the groups' digests are the
leaves of a last tree.  On every level, lag and lead columns at fixed offsets hold a node's
siblings, and the first node of each run of ``FAN`` hashes the parent.  No task ever holds
more than a stretch of ``STRETCH`` nodes, however large a group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklog.operators.joins import maybe_broadcast
from clicklog.operators.ranking import global_rank
from clicklog.session import cut_lineage
from clicklog.sources.tables import read_table

FAN = 8
STRETCH = 512 * FAN
# Proofs of groups (a few KB each) that may be broadcast; more are joined by a shuffle.
PROOFS_BROADCAST = 10_000
STEPS = "array<struct<left:string,right:string>>"


def digest(*parts: Column | str) -> Column:
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column | str) -> Column:
    """A row's leaf: each value as ``-`` if null, else its length in bytes, a colon and the value itself."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a leaf and its proof; equal to the real one only if the row is unchanged."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, step: digest(step["left"], node, step["right"]))


def proof_digest(proof: Column | str) -> Column:
    """Checksum of all siblings in a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, size, at, node) with the digests left and right of each one in its run, joined."""
    near = Window.partitionBy("tree", F.expr(f"at div {STRETCH}")).orderBy("at")
    slot = F.col("at") % FAN
    left = [F.when(slot >= d, F.lag("node", d).over(near)).otherwise("") for d in range(FAN - 1, 0, -1)]
    right = [F.when((slot + d < FAN) & (F.col("at") + d < F.col("size")), F.lead("node", d).over(near)).otherwise("")
             for d in range(1, FAN)]
    return nodes.withColumns({"left": F.concat(*left), "right": F.concat(*right)})


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of all trees, from the leaves up; a tree of one node has no further level."""
    levels, most = [leaves], leaves.agg(F.max("size")).head()[0] or 0
    while most > 1:
        parents = _with_siblings(levels[-1]).where(f"size > 1 AND at % {FAN} = 0").select(
            "tree", F.expr(f"(size + {FAN - 1}) div {FAN}").alias("size"), F.expr(f"at div {FAN}").alias("at"),
            digest("node", "right").alias("node"))
        levels.append(cut_lineage(parents))
        most = -(-most // FAN)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """(tree, top) for every tree."""
    tops = [nodes.where("size = 1").select("tree", F.col("node").alias("top")) for nodes in levels]
    while len(tops) > 1:
        tops.append(tops.pop().unionByName(tops.pop()))
    return tops[0]


def _proofs(levels: list[DataFrame]) -> DataFrame:
    """The leaves with ``proof``: the siblings on each level of their tree."""
    above = None
    for nodes in reversed(levels):
        steps = F.when(F.col("size") > 1, F.array(F.struct("left", "right"))).otherwise(F.array().cast(STEPS))
        nodes = _with_siblings(nodes).withColumn("proof", steps).drop("left", "right")
        if above is not None:
            rest = above.select("tree", F.col("at").alias("run"), F.col("proof").alias("rest"))
            nodes = (nodes.withColumn("run", F.expr(f"at div {FAN}")).join(rest, ["tree", "run"], "left")
                     .withColumn("proof", F.concat("proof", F.coalesce("rest", F.array().cast(STEPS)))).drop("run", "rest"))
        above = nodes
    return above


def merkle_proofs(rows: DataFrame, leaf: str = "leaf", group: str = "lang", order: str = "doc_id") -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``, which :func:`fold` turns back into the root.

    ``leaf`` holds each row's digest, as made by :func:`row_digest`.  Leaves ascend by ``order``
    (null first, ties by digest) within ``group``; groups ascend as text, null first.  A single
    leaf is its group's subroot.  A row given twice is two leaves.  An empty table gives no
    rows.  Columns named like the three new ones are replaced, all others are kept.
    """
    others = F.struct(*[F.col(c) for c in rows.columns if c not in ("subroot", "root", "proof")])
    # Written down first, as ranking reads its input twice: once for a sample.
    leaves = global_rank(cut_lineage(rows.select(
        # No tree is null, so that joins find all of them, and the one of null comes first.
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(order).alias("order"), F.col(leaf).alias("node"), others.alias("row"))), ["tree", "order", "node"])
    sizes = cut_lineage(leaves.groupBy("tree").agg(F.min("rank").alias("first"), F.count("rank").alias("size")))
    groups = sizes.count()
    leaves = leaves.join(maybe_broadcast(sizes, groups), "tree").select(
        "tree", "size", (F.col("rank") - F.col("first")).alias("at"), "node", "row")
    levels = _levels(leaves)

    subroots = global_rank(_tops(levels), ["tree"]).withColumn("own", F.col("tree"))
    last = _levels(subroots.select(F.lit("").alias("tree"), F.lit(groups).alias("size"),
                                   F.col("rank").alias("at"), F.col("top").alias("node"), "own"))
    root = _tops(last).head()
    joined = cut_lineage(_proofs(last).select(F.col("own").alias("tree"), F.col("node").alias("subroot"),
                                              F.lit(root.top if root else None).cast("string").alias("root"),
                                              F.col("proof").alias("rest")))
    return _proofs(levels).join(maybe_broadcast(joined, groups, PROOFS_BROADCAST), "tree").select(
        "row.*", "subroot", "root", F.concat("proof", "rest").alias("proof"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf, subroot and root of every document, and whether a tampered copy still verifies.

    A third of the documents, by a checksum of their id, are lower-cased for the check; the
    fold over the original siblings then misses the root wherever that changed a letter.
    """
    docs = read_table(spark, data_dir, "documents")
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    leaves = docs.select("doc_id", "lang", row_digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf"),
                         F.when(tampered, row_digest("doc_id", "source", "lang", "n_chars", lowered)).alias("changed"))
    proved = merkle_proofs(leaves).withColumn("folded_root", fold(F.coalesce("changed", "leaf"), "proof"))
    return proved.select("doc_id", "leaf", "subroot", "root", proof_digest("proof").alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))

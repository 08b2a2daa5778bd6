"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklog.llm.graph import connected_components
from clicklog.session import cut_lineage
from clicklog.sources.tables import read_table

SEED = 42
HALF = 32
# BITS[v, b]: bit b of byte v.
BITS = np.arange(256)[:, None] >> np.arange(8) & 1


def fingerprint(text: str | None, width: int) -> int:
    """The 64-bit SimHash of a text's ``width``-word shingles, as a signed number.

    A bit is set if it is set in over half of the shingle hashes.  A text of fewer words is
    one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    width = min(width, len(words))
    starts = (ends - sizes)[: len(words) - width + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[width - 1:].tolist())], "<u8")
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    set_in = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ BITS
    return int(np.packbits(set_in * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """(id, fp) for every row."""
    of = F.pandas_udf(lambda texts: pd.Series([fingerprint(t, width) for t in texts], dtype="int64"), "long")
    return docs.select(F.col(id_col).alias("id"), of(F.col(text_col)).alias("fp"))


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints in column ``fp`` at most ``max_bits`` apart.

    Of two halves, one differs by at most half the bits.  Each fingerprint therefore looks up
    every value in that small Hamming ball around each of its halves; a match is then
    compared over all 64 bits.
    """
    halves = prints.select("fp", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.shiftrightunsigned("fp", HALF).alias("half")),
        F.struct(F.lit(1).alias("side"), F.col("fp").bitwiseAND(2**HALF - 1).alias("half")))).alias("s"))
    masks = [sum(1 << i for i in flips) for n in range(max_bits // 2 + 1) for flips in combinations(range(HALF), n)]
    table = halves.select(F.col("fp").alias("a"), "s.side", "s.half")
    probes = halves.select(F.col("fp").alias("b"), "s.side", F.explode(
        F.transform(F.array(*map(F.lit, masks)), lambda m: F.col("s.half").bitwiseXOR(m.cast("long")))).alias("half"))
    return (table.join(probes, ["side", "half"])
            .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
            .select("a", "b").distinct())


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3,
                          max_bits: int = 3) -> DataFrame:
    """(id, fp, component) for every row: documents whose fingerprints are linked, directly or over others.

    Equal fingerprints are one node, so copies never form pairs.  ``component`` is the
    smallest id of the group.  Null and wordless texts share fingerprint 0 and link like any
    other.  Only the id and the text are read.
    """
    rows = cut_lineage(fingerprints(docs, id_col, text_col, width))
    nodes = cut_lineage(rows.groupBy("fp").agg(F.min("id").alias("first")))
    groups = connected_components(close_pairs(nodes.select("fp"), max_bits))
    # Components are over fingerprints; name each by its smallest document.
    named = cut_lineage(nodes.join(groups.withColumnRenamed("id", "fp"), "fp", "left")
                        .withColumn("component", F.coalesce("component", "fp")))
    least = named.groupBy("component").agg(F.min("first").alias("least"))
    return (rows.join(named.join(least, "component").selectExpr("fp", "least AS component"), "fp")
            .select("id", "fp", "component"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and the group of near duplicates it belongs to."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))

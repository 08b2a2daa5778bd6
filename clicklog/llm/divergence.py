"""How far apart the sources of each language are in the words they use.

Term counts are one column per source.  Terms with equal counts are put next to each other, so
that each column is a few runs of equal values; two sources are then compared run by run
instead of term by term.  Blocks of terms are compared in tasks of their own.
"""

from __future__ import annotations

from collections import Counter
from itertools import combinations, groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklog.operators.joins import maybe_broadcast
from clicklog.session import cut_lineage
from clicklog.sources.tables import read_table

LEAST_DOCS, SMOOTHING, SCALE, TOP = 30, 5, 10**9, 50
TERMS_PER_BLOCK = 20_000
# Different terms counted in a task before their counts are passed on.
COUNTED_AT_ONCE = 300_000
# Terms are runs of letters and of all characters beyond ASCII; A-Z become a-z, everything else parts terms.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, uses, docs) for texts with columns lang, source, text."""
    def count(batches):
        counts, size = {}, 0
        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                uses, held = counts.setdefault((lang, source), (Counter(), Counter()))
                own, before = text.encode().translate(LETTERS).split(), len(uses)
                uses.update(own)
                held.update(set(own))
                size += len(uses) - before
                if size > COUNTED_AT_ONCE:
                    yield from frames(counts)
                    counts, size = {}, 0
        yield from frames(counts)

    def frames(counts):
        while counts:
            (lang, source), (uses, held) = counts.popitem()
            if not uses:
                continue
            yield pd.DataFrame({"lang": [lang] * len(uses), "source": [source] * len(uses), "term": list(map(bytes.decode, uses)),
                                "uses": list(uses.values()), "docs": list(map(held.__getitem__, uses))})

    counted = docs.select("lang", "source", "text").mapInPandas(count, "lang string, source string, term string, uses long, docs long")
    # Dealt by term, so that counting by source and then by language needs one shuffle.
    return (counted.repartition("lang", "term").groupBy("lang", "source", "term")
            .agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs")))


def smoothed(count: Column | str, size: Column | str) -> Column:
    """A count's share of ``size`` in parts of SCALE, rounded down, plus one; whole numbers throughout."""
    return F.expr(f"1 + cast({SCALE} as decimal(19, 0)) * ({count} + {SMOOTHING}) div {size}")


def run_lengths(counts: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal counts ends, and its smoothed share.  ``ends`` are those of the counts' own terms."""
    last = np.flatnonzero(np.r_[counts[1:] != counts[:-1], True])
    return ends[last], np.array([1 + SCALE * (n + SMOOTHING) // size for n in counts[last].tolist()], np.int64)


def difference(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> int:
    """The sum of absolute differences over all terms, by the stretches between the ends of either's runs."""
    ends = np.union1d(a[0], b[0])
    gaps = np.abs(a[1][np.searchsorted(a[0], ends)] - b[1][np.searchsorted(b[0], ends)])
    return int(gaps @ np.diff(ends, prepend=0))


def _pair_differences(vocabulary: DataFrame, sources: DataFrame) -> DataFrame:
    """(lang, source, item, value) for all pairs of sources of a language, in both directions."""
    # Terms with the same counts everywhere are one row, and lie in the same block.
    alike = vocabulary.groupBy("lang", "own").agg(F.count("term").alias("n"))
    blocks = F.expr(f"greatest(1, terms div {TERMS_PER_BLOCK})")
    sizes = cut_lineage(sources.select("lang", blocks.alias("blocks")).distinct())
    rows = alike.join(maybe_broadcast(sizes, sizes.count()), "lang").selectExpr(
        "lang", "pmod(xxhash64(own), blocks) AS block", "own.source AS names", "own.uses AS uses", "n")
    heads = sources.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"),
                           F.array("source").alias("names"), F.lit(None).cast("array<long>").alias("uses"), F.col("size").alias("n"))

    def compare(batches):
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for (lang, _), own in groupby(rows, key=lambda row: (row.lang, row.block)):
            sizes, terms = {}, []
            for row in own:
                if row.uses is None:
                    sizes[row.names[0]] = int(row.n)
                else:
                    terms.append(row)
            ends = np.cumsum([row.n for row in terms], dtype=np.int64)
            counts = {source: np.zeros(len(terms), np.int64) for source in sizes}
            for i, row in enumerate(terms):
                for source, n in zip(row.names, row.uses):
                    counts[source][i] = n
            runs = {source: run_lengths(counts.pop(source), ends, size) for source, size in sizes.items()} if terms else {}
            yield pd.DataFrame([(lang, a, b, difference(runs[a], runs[b]) if terms else 0) for a, b in combinations(sizes, 2)],
                               columns=["lang", "a", "b", "value"])

    parts = (heads.unionByName(rows).repartition("lang", "block").sortWithinPartitions("lang", "block", "uses", "names")
             .mapInPandas(compare, "lang string, a string, b string, value long"))
    sums = parts.groupBy("lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                             F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    return sums.select("lang", "value", both.alias("pair")).select("lang", "pair.*", "value")


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top: int = TOP) -> DataFrame:
    """(lang, source, part, item, value, rank): how the sources of a language differ.

    ``docs`` has columns text, lang and source; null reads as the empty text, and other columns
    are not read.  A language keeps the terms that at least ``least_docs`` of its documents
    hold.  Part ``pair`` gives the distance to each other source, also for sources without
    terms (0 if the language keeps none).  Part ``term`` gives the ``top`` terms that a source
    uses more than its language does.  Ties are ranked by item.  A document given twice counts
    twice; an empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    vocabulary = cut_lineage(term_counts(docs).groupBy("lang", "term").agg(
        F.sum("uses").alias("total"), F.sum("docs").alias("docs"), F.sort_array(F.collect_list(F.struct("source", "uses"))).alias("own"))
        .where(F.col("docs") >= least_docs).drop("docs"))
    kept = vocabulary.select("lang", "term", "total", F.inline("own"))
    languages = vocabulary.groupBy("lang").agg(F.count("term").alias("terms"), F.sum("total").alias("lang_uses"))
    sources = cut_lineage(docs.select("lang", "source").distinct()
                          .join(kept.groupBy("lang", "source").agg(F.sum("uses").alias("uses")), ["lang", "source"], "left")
                          .join(languages, "lang", "left").fillna(0, ["uses", "terms", "lang_uses"])
                          .selectExpr("lang", "source", "terms", f"uses + {SMOOTHING} * terms AS size",
                                      f"lang_uses + {SMOOTHING} * terms AS lang_size"))
    p, q = smoothed("uses", "size"), smoothed("total", "lang_size")
    terms = (kept.join(maybe_broadcast(sources, sources.count()), ["lang", "source"]).withColumn("value", p - q).where("value > 0")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value"))
    pairs = _pair_differences(vocabulary, sources).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top))


def document_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distances between all sources of ``documents``, and each source's own terms."""
    return source_divergence(read_table(spark, data_dir, "documents"))

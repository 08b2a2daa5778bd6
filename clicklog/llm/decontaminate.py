"""Find benchmark passages inside training documents.

Winnowing: of every ``window`` consecutive words, the smallest hash among the contained
``gram``-word runs is the fingerprint.  Two equal windows have equal fingerprints, so a join
on fingerprints finds every shared window, and comparing the words around a hit settles it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklog.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words are runs of ASCII letters and digits and of everything beyond ASCII.
WORD = r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"
# Benchmark windows that one broadcast may hold (about 150 bytes each); more go in further passes.
WINDOWS_PER_PASS = 1_000_000


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else; pure ASCII texts take the faster built-in."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, UPPER, LOWER)))


def words_of(text: Column) -> Column:
    """The lower-cased words of a text; none for null."""
    return F.regexp_extract_all(lower_ascii(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(1))


def word_hashes(df: DataFrame, text_col: str, *keep: Column) -> DataFrame:
    """``keep`` and column ``words``: the 64-bit hash of each word."""
    return df.select(*keep, F.transform(words_of(F.col(text_col)), lambda w: F.xxhash64(w)).alias("words"))


def _window_minima(df: DataFrame, size: int, gram: int) -> DataFrame:
    """Add ``minima``: for each window of ``size`` words the smallest hash of its ``gram``-word runs."""
    per_window = size - gram + 1
    grams = df.withColumn("grams", F.expr(f"""transform(
        CASE WHEN size(words) >= {size} THEN sequence(0, size(words) - {gram}) END,
        i -> xxhash64({", ".join(f"get(words, i + {j})" for j in range(gram))}))"""))
    if per_window == 1:
        return grams.withColumnRenamed("grams", "minima")
    least = ", ".join(["g", *(f"get(grams, i + {j})" for j in range(1, per_window))])
    return grams.withColumn("minima", F.expr(
        f"transform(slice(grams, 1, size(grams) - {per_window - 1}), (g, i) -> least({least}))")).drop("grams")


def benchmark_windows(items: DataFrame, item_col: str, text_col: str, window: int, gram: int,
                      size: int) -> DataFrame:
    """Distinct windows of ``size`` words: (h, part, item).  Shorter items are one window of their own size."""
    hashed = word_hashes(items, text_col, F.col(item_col).cast("string").alias("item"))
    own = hashed.where(F.size("words") == size if size < window else F.size("words") >= window)
    # Outer explodes: plain ones add a filter that computes all the arrays again for every element.
    return (_window_minima(own, size, min(gram, size))
            .selectExpr("item", "words", "posexplode_outer(minima) AS (i, h)").where("h IS NOT NULL")
            .selectExpr("h", f"slice(words, i + 1, {size}) AS part", "item").distinct())


def benchmark_hits(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", window: int = 10,
                   gram: int = 5) -> DataFrame:
    """One row per document id: n_words, n_hit, items (sorted ids of the items found, as strings).

    A document word is hit if it lies in an occurrence of ``window`` consecutive words of an
    item, or of the whole item where that is shorter.  Null and empty texts have no words.
    Rows with the same id count as one document (the longest gives n_words).  An item with a
    null id marks words as hit but is not listed.  Other columns are not read.
    """
    sizes = [r[0] for r in word_hashes(items, item_text_col).where(F.size("words") > 0)
             .select(F.least(F.size("words"), F.lit(window))).distinct().collect()]
    texts = word_hashes(docs, text_col, F.col(id_col).alias("id"))
    found = [docs.select(F.col(id_col).alias("id"), F.size(words_of(F.col(text_col))).cast("long").alias("n_words"),
                         F.lit(None).cast("string").alias("item"), F.lit(None).cast("int").alias("pos"))]
    for size in sorted(sizes):
        wanted = benchmark_windows(items, item_col, item_text_col, window, gram, size)
        passes = -(-wanted.count() // WINDOWS_PER_PASS)
        per_window = size - min(gram, size) + 1
        # A fingerprint is listed where it changes, and again before it could be out of reach.
        prints = _window_minima(texts, size, min(gram, size)).withColumn("prints", F.expr(f"""filter(
            transform(minima, (h, i) -> struct(h, i)),
            s -> s.i % {per_window} = 0 OR s.h != get(minima, s.i - 1))"""))
        for part in range(passes):
            block = wanted.where(F.pmod("h", F.lit(passes)) == part) if passes > 1 else wanted
            hits = (prints.selectExpr("id", "words", "inline_outer(prints) AS (h, i)")
                    .join(F.broadcast(block), "h")
                    .selectExpr("id", "item", f"""filter(sequence(i, least(i + {per_window - 1}, size(words) - {size})),
                        s -> slice(words, s + 1, {size}) = part) AS starts"""))
            found.append(hits.selectExpr("id", "0L AS n_words", "item",
                                         f"explode_outer(flatten(transform(starts, s -> sequence(s, s + {size - 1})))) AS pos")
                         .where("pos IS NOT NULL"))
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    return (rows.groupBy("id", "pos").agg(F.max("n_words").alias("n_words"), F.collect_set("item").alias("items"))
            .groupBy("id").agg(F.max("n_words").alias("n_words"), F.count("pos").alias("n_hit"),
                               F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
            .withColumnRenamed("id", id_col))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, the words found in benchmark items, and which items."""
    hits = benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))

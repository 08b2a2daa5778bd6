"""Language of a text by prediction by partial matching over bytes.

Each language has a context tree: counts of the byte that follows every context of up to
``ORDER`` bytes.  A byte unseen in a context escapes to the next shorter one, over the bytes
not yet ruled out.  The language whose frozen tree codes the text in the fewest bits wins.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklog.sources.tables import read_table

ORDER = 3
# Training texts per language, chosen by a hash of their id; the trees need no more.
TEXTS_PER_LANGUAGE = 400
UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")
BLOCK = 1 << 20


def _grams(text: str) -> np.ndarray:
    """Each byte with the ORDER bytes before it as one number; zero bytes stand before the text."""
    data = np.frombuffer(bytes(ORDER) + text.encode(), np.uint8).astype(np.int64)
    n = len(data) - ORDER
    return sum(data[i:i + n] << 8 * (ORDER - i) for i in range(ORDER + 1))


def gram_counts(texts: DataFrame) -> pd.DataFrame:
    """(lang, gram, n) over the training texts (columns lang, text)."""
    def count(batches):
        for batch in batches:
            for lang, own in batch.groupby("lang").text:
                gram, n = np.unique(np.concatenate([_grams(t) for t in own]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": gram, "n": n})
    return (texts.mapInPandas(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())


def context_trees(counts: pd.DataFrame) -> dict:
    """Freeze the trees of all languages into arrays.

    ``bits[node * width + symbol]`` holds each language's code length of a symbol after a
    context; ``node`` maps the ORDER last symbols to the longest context that any tree knows.
    """
    langs = sorted(counts.lang.unique())
    seen = np.unique(counts.gram.to_numpy() & 255)
    symbol = np.zeros(256, np.int64)
    symbol[seen] = np.arange(1, len(seen) + 1)
    width = len(seen) + 1
    gram = counts.gram.to_numpy()
    path = [symbol[gram >> 8 * i & 255] for i in range(ORDER + 1)]  # path[0] is the byte itself
    of = np.searchsorted(langs, counts.lang.to_numpy())
    node = np.zeros(1, np.int64)
    prob = np.full((len(langs), 1, width), 1 / width)
    tables, rows = [], 0
    context = np.zeros(len(gram), np.int64)
    for depth in range(ORDER + 1):
        if depth:
            context = context + path[depth] * width ** (depth - 1)
        known, place = np.unique(context, return_inverse=True)
        n = np.zeros((len(langs), len(known), width))
        np.add.at(n, (of, place, path[0]), counts.n.to_numpy())
        shorter = prob[:, node[known % width ** max(depth - 1, 0)] - (rows - prob.shape[1] if depth else 0)]
        total, kinds = n.sum(2, keepdims=True), (n > 0).sum(2, keepdims=True)
        left = np.where(n > 0, 0, shorter)
        escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1)
        prob = n / np.maximum(total + kinds, 1) + escape * left / np.maximum(left.sum(2, keepdims=True), 1e-12)
        node = node[np.arange(width ** depth) % width ** max(depth - 1, 0)].copy()
        node[known] = rows + np.arange(len(known))
        tables.append(-np.log2(np.maximum(prob, 1e-12)).transpose(1, 2, 0).reshape(-1, len(langs)).astype(np.float32))
        rows += len(known)
    return {"langs": langs, "symbol": symbol, "width": width, "node": node.astype(np.int32),
            "bits": np.concatenate(tables)}


def code_lengths(trees: dict, text: str) -> np.ndarray:
    """Bits that each language's tree needs for the text."""
    data = np.frombuffer(bytes(ORDER) + text.encode(), np.uint8)
    width, total = trees["width"], np.zeros(len(trees["langs"]))
    for start in range(0, len(data) - ORDER, BLOCK):
        s = trees["symbol"][data[start:start + BLOCK + ORDER]]
        n = len(s) - ORDER
        context = s[:n]
        for i in range(1, ORDER):
            context = context * width + s[i:i + n]
        total += np.ones(n, np.float32) @ trees["bits"][trees["node"][context] * width + s[ORDER:]]
    return total


def identify_languages(docs: DataFrame, training: DataFrame, text_col: str = "text",
                       into: str = "language") -> DataFrame:
    """``docs`` with a column ``into``: struct(lang, score).

    ``training`` has columns lang and text; rows with a null in either teach nothing.  The score
    is the probability of the language found, if all are as likely beforehand.  A null text, and
    one without a letter, is ``und`` with score 0, and so is every text if nothing was learned.
    """
    counts = gram_counts(training.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text"))
    trees = docs.sparkSession.sparkContext.broadcast(context_trees(counts) if len(counts) else None)

    def identify(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            if trees.value is None or text is None or not LETTER.search(text):
                out.append((UNDETERMINED, 0.0))
                continue
            bits = code_lengths(trees.value, text)
            best = int(bits.argmin())
            out.append((trees.value["langs"][best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())))
        return pd.DataFrame(out, columns=["lang", "score"])

    return docs.withColumn(into, F.pandas_udf(identify, "lang string, score double")(F.col(text_col)))


def held_out(id_col: str) -> Column:
    """Whether a document is kept from training: a third of all, by the checksum of its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def training_texts(docs: DataFrame, limit: int = TEXTS_PER_LANGUAGE) -> DataFrame:
    """About ``limit`` labelled documents of each language (all, if there are fewer), by a hash of the id."""
    able = docs.where("lang IS NOT NULL AND text IS NOT NULL").where(~held_out("doc_id"))
    share = able.groupBy("lang").agg((F.lit(limit) / F.count("lang")).alias("share"))
    return (able.join(F.broadcast(share), "lang")
            .where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000).select("lang", "text"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the language found and its score."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_languages(docs.select("doc_id", "text"), training_texts(docs))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        "language.score")

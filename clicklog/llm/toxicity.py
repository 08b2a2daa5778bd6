"""Score texts for insults with a subsequence string kernel.

Two words are alike if they share three-letter subsequences; each gap inside one weakens it, so
an insult with letters inserted or left out stays close to the original.  Landmarks are words
that mark toxic texts.  A sentence is described by how close its words come to each landmark,
and a support vector machine learns from labelled sentences what that is worth.  A text scores
as its worst sentence.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklog.session import cut_lineage
from clicklog.sources.tables import read_table

DECAY, SPAN = 0.6, 6
LETTERS = 42  # 0: no letter, 1-26: a-z, 27-39: other letters, 40 and 41: start and end of the word
TRIPLES = [(j, k, DECAY ** (k - 2)) for k in range(2, SPAN) for j in range(1, k)]
STRIP = ".,;:!?\"'()[]|"
# Bounds of what is learned from: documents of each label, and landmark words.
TRAINING_DOCS, LANDMARKS = 4000, 600
# Words less alike than this to a landmark say nothing about it.
ALIKE = 0.6
ROUNDS = 4
WORDS_AT_ONCE, WORDS_KEPT, SENTENCES_AT_ONCE = 2000, 300_000, 2000

# A sentence: how close its words come to the landmarks that they resemble.
Sentence = dict[int, float]


def triple_weights(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word number, triple, weight) for all gapped letter triples; a word's squared weights sum to 1."""
    # Each word stands between marks and is followed by SPAN blanks, so no triple spans two words.
    joined = "\x01" + ("\x02" + "\x00" * SPAN + "\x01").join(words) + "\x02" + "\x00" * SPAN
    code = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    s = np.where((code >= 97) & (code < 123), code - 96, np.where(code >= 0xAA, 27 + code % 13, 0))
    s[code == 1], s[code == 2] = 40, 41
    owner = np.repeat(np.arange(len(words)), [len(w) + SPAN + 2 for w in words])
    n, keys, weights = len(s) - SPAN, [], []
    for j, k, w in TRIPLES:
        at = np.flatnonzero((s[:n] > 0) & (s[j:n + j] > 0) & (s[k:n + k] > 0))
        keys.append(((owner[at] * LETTERS + s[at]) * LETTERS + s[at + j]) * LETTERS + s[at + k])
        weights.append(np.full(len(at), w))
    keys, where = np.unique(np.concatenate(keys), return_inverse=True)
    value = np.bincount(where, np.concatenate(weights), len(keys))
    owner = keys // LETTERS**3
    return owner, keys % LETTERS**3, value / np.sqrt(np.bincount(owner, value**2, len(words)))[owner]


class Landmarks:
    """Words that others are compared with, found by the triples they hold."""

    def __init__(self, words: list[str]):
        self.size = len(words)
        owner, triple, weight = triple_weights(words)
        order = np.argsort(triple, kind="stable")
        self.owner, self.weight = owner[order], weight[order]
        self.triples, self.start, self.count = np.unique(triple[order], return_index=True, return_counts=True)
        self.known: dict[str, list | None] = {}

    def kernel(self, words: list[str]) -> np.ndarray:
        """How alike each word and each landmark are, from 0 to 1."""
        owner, triple, weight = triple_weights(words)
        at = np.minimum(np.searchsorted(self.triples, triple), len(self.triples) - 1)
        shared = self.triples[at] == triple
        owner, at, weight = owner[shared], at[shared], weight[shared]
        many = self.count[at]
        each = np.arange(many.sum()) + np.repeat(self.start[at] - np.cumsum(many) + many, many)
        products = np.repeat(weight, many) * self.weight[each]
        return np.bincount(np.repeat(owner * self.size, many) + self.owner[each], products,
                           len(words) * self.size).reshape(len(words), self.size)

    def sentences(self, text: str) -> list[Sentence]:
        """The sentences that hold a word like a landmark."""
        words = text.lower().split()
        new = list(set(words).difference(self.known))
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
            new = list(set(words))
        # Each word is compared once, whatever marks stand around it.
        bare = {word: word.strip(STRIP) for word in new}
        apart = list(set(bare.values()).difference(self.known))
        for i in range(0, len(apart), WORDS_AT_ONCE):
            some = apart[i:i + WORDS_AT_ONCE]
            alike = self.kernel(some)
            self.known.update(dict.fromkeys(some))
            for word, mark in zip(*np.nonzero(alike > ALIKE)):
                self.known[some[word]] = (self.known[some[word]] or []) + [(int(mark), float(alike[word, mark] - ALIKE) / (1 - ALIKE))]
        self.known.update((word, self.known[own]) for word, own in bare.items())
        out, last = [], None
        hits = [(i, found) for i, word in enumerate(words) if (found := self.known[word])]
        if hits:
            ends = np.cumsum([word[-1] in ".!?" for word in words])
        for i, found in hits:
            sentence = ends[i - 1] if i else 0
            if sentence != last:
                out.append({})
                last = sentence
            for mark, value in found:
                out[-1][mark] = max(out[-1].get(mark, 0.0), value)
        return out


def separate(sentences: list[Sentence], y: np.ndarray, size: int, ridge: float = 1.0) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss, classes of equal weight), by Newton steps."""
    cost = np.where(y > 0, len(y) / (y > 0).sum(), len(y) / (y < 0).sum()) / 2
    w, inside = np.zeros(size + 1), np.ones(len(y), bool)
    for _ in range(30):
        left, right, values = ridge * np.eye(size + 1), np.zeros(size + 1), np.zeros(len(y))
        left[-1, -1] = 1e-6
        for start in range(0, len(y), SENTENCES_AT_ONCE):
            part = slice(start, start + SENTENCES_AT_ONCE)
            x = _matrix(sentences[part], size)[inside[part]]
            own = x * cost[part][inside[part], None]
            left += own.T @ x
            right += own.T @ y[part][inside[part]]
        w = np.linalg.solve(left, right)
        for start in range(0, len(y), SENTENCES_AT_ONCE):
            part = slice(start, start + SENTENCES_AT_ONCE)
            values[part] = _matrix(sentences[part], size) @ w
        if (inside == (now := y * values < 1)).all():
            break
        inside = now
    return w


def _matrix(sentences: list[Sentence], size: int) -> np.ndarray:
    """A row for each sentence, with a column of ones at the end."""
    out = np.zeros((len(sentences), size + 1))
    out[:, -1] = 1
    for row, sentence in zip(out, sentences):
        row[list(sentence)] = list(sentence.values())
    return out


def decision(weights: np.ndarray, sentences: list[Sentence]) -> float:
    """The value of a text's worst sentence; above 0 means toxic."""
    return weights[-1] + max((sum(weights[mark] * value for mark, value in s.items()) for s in sentences), default=0.0)


def fit_sentences(texts: list[tuple[int, list[Sentence]]], size: int) -> np.ndarray | None:
    """Weights of all landmarks, and the offset, from (label, sentences) of texts.

    Every sentence of a clean text is clean; of a toxic one, the worst sentence is toxic, which
    each round judges by the weights found so far.  None without examples of both.
    """
    toxic, clean = [s for label, s in texts if label and s], [s for label, s in texts if not label]
    if not toxic or not clean:
        return None
    plain = [s for own in clean for s in own or [{}]]
    weights = np.ones(size + 1)
    for _ in range(ROUNDS):
        worst = [max(own, key=lambda s: decision(weights, [s])) for own in toxic]
        weights = separate(worst + plain, np.r_[np.ones(len(worst)), -np.ones(len(plain))], size)
    return weights


def marking_words(texts: DataFrame) -> list[str]:
    """The words that stand in the most different places of toxic texts and, next to those, in no clean ones.

    A place is told by the words beside it, so copies of a text add nothing.
    """
    words = texts.select("toxic", F.split(F.lower("text"), r"\s+").alias("w"))
    places = words.select("toxic", "w", F.posexplode_outer("w").alias("i", "word")).select(
        "toxic", F.btrim("word", F.lit(STRIP)).alias("word"),
        F.xxhash64(F.get("w", F.col("i") - 1), F.get("w", F.col("i") + 1)).alias("beside"))
    count = lambda label: F.count(F.when(F.col("toxic") == label, 1))
    return [r.word for r in places.where("length(word) BETWEEN 3 AND 40").distinct().groupBy("word")
            .agg(count(1).alias("toxic"), count(0).alias("clean")).where("toxic > 1 AND clean * 50 <= toxic")
            .orderBy(F.desc("toxic"), "word").limit(LANDMARKS).collect()]


def score_toxicity(docs: DataFrame, training: DataFrame, text_col: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with a column ``into`` from 0 to 1, higher for texts likelier toxic.

    ``training`` has columns text and toxic (0 or 1); rows with a null in either teach nothing.
    Landmarks come from one half of its texts and their weights from the other, so that a word
    that was toxic by chance in the first gets no weight.  Its sentences are gathered on the
    driver, so it should be a bounded sample.  Null and empty texts score 0, and so do all texts
    if no insult could be learned.
    """
    training = cut_lineage(training.where("text IS NOT NULL AND toxic IS NOT NULL").select("text", "toxic"))
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    words = marking_words(training.where(half == 0))

    def describe(batches):
        marks = Landmarks(words)
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "sentences": [pickle.dumps(marks.sentences(text)) for text in batch["text"]]})

    weights = None
    if words:
        described = training.where(half == 1).mapInPandas(describe, "toxic int, sentences binary").toLocalIterator()
        weights = fit_sentences([(r.toxic, pickle.loads(r.sentences)) for r in described], len(words))

    if weights is not None:  # landmarks without weight change no score
        used = np.flatnonzero(weights[:-1])
        words, weights = [words[i] for i in used], weights[[*used, -1]]

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        marks = Landmarks(words) if weights is not None and words else None
        for texts in batches:
            yield pd.Series([1 / (1 + np.exp(-4 * decision(weights, marks.sentences(text)))) if text and marks else 0.0
                             for text in texts], dtype=float)

    score.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return docs.withColumn(into, F.pandas_udf(score, "double")(F.col(text_col)))


def held_out(id_col: str) -> Column:
    """Whether a document is kept from training: a fifth of all, by the checksum of its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its toxicity score and the label that follows from it."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out("doc_id") & F.col("toxic").isin(0, 1))
    share = F.broadcast(labels.groupBy("toxic").agg((F.lit(TRAINING_DOCS) / F.count("toxic")).alias("share")))
    # About TRAINING_DOCS ids of each label, however many labels there are.
    chosen = labels.join(share, "toxic").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000)
    scored = score_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))

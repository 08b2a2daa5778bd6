"""Pack tokenized documents into as few fixed-length sequences as possible.

A grouping genetic algorithm works on whole sequences: a child takes the best-filled
sequences of one parent, keeps those of the other that share no piece with them, and
best-fits the pieces left over.  Pieces are dealt into blocks; several islands evolve each
block in tasks of their own and hand their best packing to the next island between epochs.
"""

from __future__ import annotations

import os
import random
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklog.session import cut_lineage
from clicklog.sources.tables import read_table

CAPACITY = 4096
END_ID = 1
PIECES_PER_BLOCK = 4000
ISLANDS, EPOCHS, PEOPLE, CHILDREN = 2, 2, 3, 6
# The tokenizer's own rule for splitting lower-cased text into words.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Texts with special tokens, letters whose lower case depends on their place, or characters that only Python
# takes for white space are encoded whole.
WHOLE = ("<|", "Σ", "İ", "\x1c", "\x1d", "\x1e", "\x1f")
# Characters of text whose ids are remembered; each part counts for PART more than its length.
CHARS_KEPT, PART = 28_000_000, 20
MARKS = ".,;:!?"
# New words encoded as one text, and characters of text looked at together.
WORDS_AT_ONCE, CHARS_AT_ONCE = 1000, 1_000_000


class WordEncoder:
    """Token ids of whole texts, remembering the ids of each part between white space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.held = 0
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _remember(self, ids: dict[str, bytes]) -> None:
        self.known.update(ids)
        self.held += sum(map(len, ids)) + PART * len(ids)

    def _learn(self, words: list[str]) -> None:
        """Encode many words as one text and cut its ids where a word ends."""
        for at in range(0, len(words), WORDS_AT_ONCE):
            some = words[at:at + WORDS_AT_ONCE]
            ids = self._encode([" ".join(some)])[0]
            ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
            if len(ends) == len(some):
                data = ids.tobytes()
                self._remember(dict(zip(some, map(data.__getitem__, map(slice, [0, *ends], ends)))))
            else:
                self._remember(dict(zip(some, (i.tobytes() for i in self._encode(some)))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """For each text its ids as little-endian unsigned 32-bit numbers."""
        split = [None if any(mark in t for mark in WHOLE) else unicodedata.normalize("NFC", t).lower().split() for t in texts]
        if self.held > CHARS_KEPT:
            self.known.clear()
            self.held = 0
        known, new = self.known, set()
        for own in filter(None, split):
            new.update(own)
        new.difference_update(known)
        # Most parts are a word, or a word and a mark; the others take the tokenizer's rule.
        mixed = {part: (part[:-1], part[-1]) if part[-1] in MARKS and part[:-1].isalpha() else WORD.findall(part)
                 for part in new if not part.isalpha()}
        new.difference_update(mixed)
        new.update(*mixed.values())
        self._learn(list(new.difference(known)))
        self._remember({part: b"".join([known[word] for word in own]) for part, own in mixed.items()})
        return [self._encode([text])[0].tobytes() if own is None else b"".join([known[part] for part in own])
                for text, own in zip(texts, split)]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks that a Python process runs, so that words stay known."""
    return WordEncoder(path)


def portions(texts: list[str]) -> Iterator[list[str]]:
    """The texts in order, in lists of about CHARS_AT_ONCE characters."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= CHARS_AT_ONCE:
            yield texts[start:i + 1]
            start, size = i + 1, 0
    yield texts[start:]


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = CAPACITY) -> DataFrame:
    """(id, piece, start, length, ids_crc32): each document's tokens and an end mark, cut every ``capacity``."""
    def cut(batches):
        encoder, end = word_encoder(tokenizer), np.uint32(END_ID).tobytes()
        for batch in batches:
            rows, keys = [], iter(batch["id"])
            for texts in portions([text or "" for text in batch["text"]]):
                for ids, key in zip(encoder.encode(texts), keys):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at:at + 4 * capacity]
                        rows.append((key, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInPandas(cut, f"id {source.schema['id'].dataType.simpleString()}, piece int, start long, "
                                   "length long, ids_crc32 long")


def best_fit(bins: list[list], items: list[int], size: list[int], capacity: int) -> list[list]:
    """Put each item, in the order given, where the least room is left over.  A bin is [room, items]; ``bins`` is extended."""
    by_room: list[list] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r: some bin has room r
    for b in bins:
        by_room[b[0]].append(b)
        rooms |= 1 << b[0]
    for i in items:
        fit = rooms >> size[i]
        if fit:
            room = size[i] + (fit & -fit).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            b = [capacity, []]
            bins.append(b)
        b[0] -= size[i]
        b[1].append(i)
        by_room[b[0]].append(b)
        rooms |= 1 << b[0]
    return bins


def crossover(a: list[list], b: list[list], size: list[int], capacity: int, rng: random.Random) -> list[list]:
    """Inject well-filled bins of ``b`` into ``a`` and best-fit the pieces that lose their place.

    The emptiest bins of ``a`` are given up too, so that the last pieces have room to move.
    """
    full = sorted(b, key=lambda x: x[0])[: max(1, len(b) // 2)]
    child = [[room, list(items)] for room, items in full if rng.random() < 0.5]
    taken = {i for _, items in child for i in items}
    displaced = []
    for place, (room, items) in enumerate(sorted(a, key=lambda x: x[0])):
        if place < len(a) // 2 and taken.isdisjoint(items):
            child.append([room, list(items)])
        else:
            displaced += [i for i in items if i not in taken]
    return best_fit(child, sorted(displaced, key=size.__getitem__, reverse=True), size, capacity)


def evolve(size: list[int], elite: list[int] | None, seed: int, capacity: int = CAPACITY) -> list[int]:
    """The bin number of each item in the best packing found; ``elite`` is one that came from elsewhere.

    The first packings take the items in random order.  The search ends when no packing can have fewer bins.
    """
    rng, everything = random.Random(seed), list(range(len(size)))
    fitness = lambda bins: (len(bins), -sum((capacity - room) ** 2 for room, _ in bins))
    fewest = -(-sum(size) // capacity)
    people = [best_fit([], rng.sample(everything, len(size)), size, capacity) for _ in range(PEOPLE)]
    if elite is not None:
        bins: dict[int, list] = {}
        for i, b in enumerate(elite):
            own = bins.setdefault(b, [capacity, []])
            own[0] -= size[i]
            own[1].append(i)
        people.append(list(bins.values()))
    for _ in range(CHILDREN):
        people = sorted(people, key=fitness)[:PEOPLE]
        if len(people[0]) == fewest:
            break
        people.append(crossover(*rng.sample(people, 2), size, capacity, rng))
    place = [0] * len(size)
    for number, (_, items) in enumerate(min(people, key=fitness)):
        for i in items:
            place[i] = number
    return place


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (columns id, piece, length, and any others).

    Pieces lie in their sequence without gaps, in order of id and piece.  Blocks hold about
    PIECES_PER_BLOCK pieces whatever the corpus, and each leaves at most one sequence ill-filled.
    Every row is a piece of its own, also where ids are null or repeated.
    """
    # The rows' numbers are written down: a second evaluation could deal them differently.
    pieces = cut_lineage(pieces.withColumns({"content": F.xxhash64(*pieces.columns), "row": F.monotonically_increasing_id()}))
    blocks = max(1, -(-pieces.count() // PIECES_PER_BLOCK))
    own = F.sort_array(F.collect_list(F.struct("length", "id", "piece", "content", "row")))
    packed = (pieces.groupBy(F.pmod("content", F.lit(blocks)).alias("block"))
              .agg(F.transform(own, lambda p: F.struct(p["length"].alias("length"), p["row"].alias("row"))).alias("own"))
              .withColumn("island", F.explode(F.array(*map(F.lit, range(ISLANDS)))))
              .withColumn("place", F.lit(None).cast("array<int>")))
    for epoch in range(EPOCHS):
        step = F.pandas_udf(lambda size, elite, seed: pd.Series([
            evolve([int(x) for x in s], None if e is None else list(e), int(n), capacity)
            for s, e, n in zip(size, elite, seed)]), "array<int>")
        packed = cut_lineage(packed.repartition(min(blocks * ISLANDS, 2000), "block", "island").withColumn(
            "place", step("own.length", "place", F.xxhash64("block", "island", F.lit(epoch)))))
        if epoch < EPOCHS - 1:
            best = packed.select("block", ((F.col("island") + 1) % ISLANDS).alias("island"), "place")
            packed = packed.drop("place").join(best, ["block", "island"])
    chosen = packed.groupBy("block").agg(F.min_by(F.struct("own", "place"), F.struct(F.array_max("place"), "island")).alias("x"))
    places = chosen.select("block", F.explode(F.arrays_zip("x.own", "x.place")).alias("p")).selectExpr(
        "p.own.row", "block * 4294967296 + p.place AS sequence_id")
    offset = F.expr("sum(length) OVER (PARTITION BY sequence_id ORDER BY id, piece, content, row ROWS UNBOUNDED PRECEDING) - length")
    return pieces.join(places, "row").withColumn("offset", offset).drop("row", "content")


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its place: id, piece, start, length, ids_crc32, sequence_id, offset.

    A null or empty text is its end mark alone.  Rows with a null or repeated id are documents
    of their own.  Only id and text are read.
    """
    return pack_pieces(token_pieces(docs, tokenizer, id_col, text_col, capacity), capacity).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer)

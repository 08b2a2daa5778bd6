"""Byte-level BPE: texts to token ids and back, many words at a time.

Words that aren't known yet are laid out as the rows of padded matrices, one matrix for words
of similar length.  In each round every row merges its leftmost pair of lowest rank, and the
matrix loses a column; rows without a pair to merge are done.  A hash table says which token a
pair of tokens makes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklog.sources.tables import read_table

# The vocabulary's rule for splitting text.  White space is spelt out, as libraries differ on control characters.
SPACE = r"\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
SPLIT = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
PAD = -1
NONE = np.int32(2**31 - 1)  # later than any rank
ODD = np.uint64(0x9E3779B97F4A7C15)
WIDTHS = (4, 8, 16, 32, 64, 128, 256)
ROWS_AT_ONCE = 20_000
CHARS_AT_ONCE = 1_000_000
# Words remembered between texts, and the longest of them.
WORDS_KEPT, LENGTH_KEPT = 300_000, 64


class PairTable:
    """The rank of the token that two tokens make together, by open addressing."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [(a << 32 | b, rank) for token, rank in ranks.items() for cut in range(1, len(token))
                 if (a := ranks.get(token[:cut])) is not None and (b := ranks.get(token[cut:])) is not None]
        keys = np.array([key for key, _ in pairs], np.int64)
        bits = max(4, (4 * len(pairs)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.keys, self.ranks = np.full(2**bits, -1), np.full(2**bits, NONE, np.int32)
        values, at = np.array([rank for _, rank in pairs], np.int32), self._slots(keys)
        while len(keys):
            free = self.keys[at] == -1
            self.keys[at[free]] = keys[free]
            stored = self.keys[at] == keys  # of several keys for one slot, the last one got it
            self.ranks[at[stored]] = values[stored]
            keys, values, at = keys[~stored], values[~stored], at[~stored] + 1 & 2**bits - 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * ODD >> self.shift).astype(np.int64)

    def find(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The ranks of many pairs at once, NONE where two tokens make no other."""
        keys = first.astype(np.int64) << 32 | second.astype(np.int64) & 0xFFFFFFFF
        at = self._slots(keys)
        there = self.keys[at]
        out = np.where(there == keys, self.ranks[at], NONE)
        left = np.nonzero((there != keys) & (there != -1))
        while len(left[0]):
            at[left] = at[left] + 1 & len(self.keys) - 1
            there = self.keys[at[left]]
            out[left] = np.where(there == keys[left], self.ranks[at[left]], NONE)
            left = tuple(axis[(there != keys[left]) & (there != -1)] for axis in left)
        return out


class ByteEncoder:
    """Token ids of texts by a table of ranks, and texts of token ids."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
        self.pairs = PairTable(ranks)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.known: dict[str, bytes] = {}

    def _merge_rows(self, words: list[bytes]) -> list[bytes]:
        """The ids of words of similar length."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ids = np.full((len(words), sizes.max() + 1), PAD, np.int32)
        ids[np.arange(ids.shape[1]) < sizes[:, None]] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        out, number = [b""] * len(words), np.arange(len(words))
        ranks = self.pairs.find(ids[:, :-1], ids[:, 1:])
        while len(ids):
            row, at = np.arange(len(ids)), ranks.argmin(1)
            best = ranks[row, at]
            done = best == NONE
            if done.any():
                for i, own in zip(number[done].tolist(), ids[done]):
                    out[i] = own[own != PAD].astype("<u4").tobytes()
                ids, ranks, number, at, best = ids[~done], ranks[~done], number[~done], at[~done], best[~done]
                row = np.arange(len(ids))
                if not len(ids):
                    break
            # The pair becomes one token, so each row is one column shorter.
            ids[row, at] = best
            ids = np.delete(ids.ravel(), row * ids.shape[1] + at + 1).reshape(len(ids), -1)
            ranks = np.delete(ranks.ravel(), row * ranks.shape[1] + at).reshape(len(ids), -1)
            right = at < ranks.shape[1]
            ranks[row[right], at[right]] = self.pairs.find(ids[row[right], at[right]], ids[row[right], at[right] + 1])
            left = at > 0
            ranks[row[left], at[left] - 1] = self.pairs.find(ids[row[left], at[left] - 1], ids[row[left], at[left]])
        return out

    def _merge_long(self, word: bytes) -> bytes:
        """The ids of one long word.

        Pairs of the lowest rank are merged together, from the left, unless a token made so
        would at once be part of a pair of lower rank; then only the leftmost one is.
        """
        ids = np.append(self.byte_ids[np.frombuffer(word, np.uint8)], np.int32(PAD))
        while (ranks := self.pairs.find(ids[:-1], ids[1:])).min() < NONE:
            best = ranks.min()
            at = np.flatnonzero(ranks == best)
            start = np.r_[True, np.diff(at) > 1]
            at = at[(np.arange(len(at)) - np.flatnonzero(start)[np.cumsum(start) - 1]) % 2 == 0]
            before = np.where(np.r_[False, np.diff(at) == 2], best, ids[np.maximum(at - 1, 0)])
            before[at == 0] = PAD
            made = np.full(len(at), best)
            if min(self.pairs.find(before, made).min(), self.pairs.find(made, ids[np.minimum(at + 2, len(ids) - 1)]).min()) <= best:
                at = at[:1]
            ids[at] = best
            ids = np.delete(ids, at + 1)
        return ids[:-1].astype("<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        by_width: dict[int, list[str]] = {}
        for word in words:
            by_width.setdefault(int(np.searchsorted(WIDTHS, len(word.encode()))), []).append(word)
        for width, own in by_width.items():
            if width == len(WIDTHS):
                self.known.update((word, self._merge_long(word.encode())) for word in own)
                continue
            for i in range(0, len(own), ROWS_AT_ONCE):
                some = own[i:i + ROWS_AT_ONCE]
                self.known.update(zip(some, self._merge_rows([word.encode() for word in some])))

    def encode(self, texts: list[str]) -> list[bytes]:
        """For each text its ids as little-endian unsigned 32-bit numbers."""
        split = [SPLIT.findall(text) for text in texts]
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        new = list(set().union(*split).difference(self.known))
        self._learn(new)
        out = [b"".join(map(self.known.__getitem__, own)) for own in split]
        for word in new:
            if len(word) > LENGTH_KEPT:
                del self.known[word]
        return out

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def byte_encoder(path: str) -> ByteEncoder:
    """One encoder for all tasks that a Python process runs, so that words stay known."""
    return ByteEncoder(path)


def portions(texts: list[str]) -> Iterator[list[str]]:
    """The texts in order, in lists of about CHARS_AT_ONCE characters."""
    some, size = [], 0
    for text in texts:
        some.append(text)
        size += len(text)
        if size >= CHARS_AT_ONCE:
            yield some
            some, size = [], 0
    yield some


def _column(of: Column | str, kind: str, ranks_file: str, values: Callable[[ByteEncoder, list], list],
            empty: str | bytes = "") -> Column:
    """A column of what ``values`` makes of an encoder and some texts or ids; null counts as empty."""
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series | pd.DataFrame]:
        encoder = byte_encoder(ranks_file)
        for batch in batches:
            # In portions, so that the results of a batch of long texts are never held together.
            for some in portions([value or empty for value in batch]):
                out = values(encoder, some)
                yield pd.DataFrame(out, columns=["ids", "text"]) if kind.startswith("struct") else pd.Series(out, dtype=object)

    result = pd.DataFrame if kind.startswith("struct") else pd.Series
    apply.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[result]}
    return F.pandas_udf(apply, kind)(of)


def encode_texts(text: Column | str, ranks_file: str) -> Column:
    """A text's token ids as one binary value of little-endian unsigned 32-bit numbers; null counts as empty."""
    return _column(text, "binary", ranks_file, ByteEncoder.encode)


def decode_ids(ids: Column | str, ranks_file: str) -> Column:
    """The bytes that token ids in the form of :func:`encode_texts` stand for; null counts as empty."""
    return _column(ids, "binary", ranks_file, lambda encoder, some: list(map(encoder.decode, some)), b"")


def round_trip(text: Column | str, ranks_file: str) -> Column:
    """A text's ids and, as ``text``, the bytes that they decode to, in one pass of one Python process."""
    return _column(text, "struct<ids:binary,text:binary>", ranks_file,
                   lambda encoder, some: [(ids, encoder.decode(ids)) for ids in encoder.encode(some)])


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: its number of tokens, and checksums of its ids and of what they decode to."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_table(spark, data_dir, "documents").select("doc_id", round_trip("text", ranks).alias("done"))
    return docs.select("doc_id", F.expr("octet_length(done.ids) div 4").alias("n_tokens"), F.sha2("done.ids", 256).alias("ids_sha256"),
                       F.sha2("done.text", 256).alias("decoded_sha256"))

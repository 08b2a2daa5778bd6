"""Remove word passages that occur more than once, found by suffix automata.

Passages are sharded by anchor.  Each shard gets a suffix automaton of its different passages
with their number of copies; streaming a passage through it gives, at every word, the longest
match that occurs at least twice, and windows inside such matches are removed everywhere.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklog.llm.repeats import covered, in_buckets, offsets, repeated_ranges, with_ranges
from clicklog.llm.row_keys import for_each_row
from clicklog.sources.tables import read_table


def word_units(text: str | None) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Words are runs of anything but ASCII white space, joined by one space."""
    words = (text or "").encode().split()
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    return b" ".join(words), ends - sizes, ends


class SuffixAutomaton:
    """All substrings of some word sequences, and how often each occurs."""

    def __init__(self, sequences: list[tuple[list, int]]):
        self.next, self.link, self.length, self.count = [{}], [-1], [0], [0]
        for words, copies in sequences:
            state = 0
            for word in words:
                state = self._extend(state, word)
                self.count[state] += copies
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.count[self.link[state]] += self.count[state]

    def _add(self, length: int, following: dict, link: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.count.append(0)
        return len(self.next) - 1

    def _split(self, state: int, word, target: int) -> int:
        """A copy of ``target`` for the shorter strings that end there by way of ``state``."""
        copy = self._add(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, state: int, word) -> int:
        target = self.next[state].get(word)
        if target is not None:
            return target if self.length[target] == self.length[state] + 1 else self._split(state, word, target)
        new = self._add(self.length[state] + 1, {}, 0)
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][word]
            self.link[new] = target if self.length[target] == self.length[state] + 1 else self._split(state, word, target)
        return new

    def repeated(self, words: list) -> list[int]:
        """At each word, the length of the longest match ending there that occurs at least twice."""
        state = length = 0
        out = []
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            while state and self.count[state] < 2:
                state = self.link[state]
                length = self.length[state]
            out.append(length)
        return out


def remove_shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 35,
                           gram: int = 8) -> DataFrame:
    """(id, text, n_words, n_removed): texts without the words of any ``size``-word window that occurs twice.

    Every occurrence goes, the first too, also within one document.  Kept words are joined by
    one space.  Null and short texts lose nothing; null gives an empty text.  Rows with the same
    id, or with none, are documents of their own, so a row given twice loses its passages in
    both.  Other columns are not read.
    """
    def judge(own):
        words = [content.split(b" ") for content, *_ in own]
        shard = SuffixAutomaton([(w, n) for w, (_, n, *_) in zip(words, own)])
        found = [offsets([m >= size for m in shard.repeated(w)[size - 1:]]) for w in words]
        return [(o, []) for o in found]

    def remove(batches):
        for batch in batches:
            rows = []
            for i, text, ranges in zip(batch["id"], batch["text"], batch["ranges"]):
                words = (text or "").encode().split()
                gone = covered(ranges, len(words))
                rows.append((i, b" ".join(w for w, g in zip(words, gone.tolist()) if not g).decode(), len(words), int(gone.sum())))
            yield pd.DataFrame(rows, columns=["id", "text", "n_words", "n_removed"])

    def cut(source):
        source = in_buckets(source)
        ranges = repeated_ranges(source, word_units, size, gram, judge, keep_first=False)
        key = source.schema["id"].dataType.simpleString()
        return with_ranges(source, ranges).mapInPandas(remove, f"id {key}, text string, n_words long, n_removed long")

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return for_each_row(source, cut).withColumnRenamed("id", id_col)


def documents_without_shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many were removed, and a checksum of the rest."""
    kept = remove_shared_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

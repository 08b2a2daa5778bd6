"""Remove byte strings that occurred earlier in the corpus, found by suffix arrays.

The suffixes of an anchor's different passages are sorted by grouping: suffixes with the same
longest Lyndon prefix form a group, groups take their places from the largest down, and the
order inside all groups follows in one pass along each suffix's previous smaller one.
"""

from __future__ import annotations

from collections import Counter
from operator import ne

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklog.llm.repeats import covered, in_buckets, offsets, repeated_ranges, with_ranges
from clicklog.llm.row_keys import for_each_row
from clicklog.sources.tables import read_table


def suffix_array(text: bytes) -> list[int]:
    """The starts of all suffixes in sorted order.

    ``text`` holds one or more strings, each closed by a zero byte and free of others.  The
    closing bytes come first, in order of place.
    """
    n = len(text)
    prefix = [b""] * n  # the longest Lyndon word each suffix starts with
    after = list(range(1, n + 1))  # where it ends
    before = [-1] * n  # the nearest earlier suffix of a smaller group
    for i in range(n - 2, -1, -1):
        if text[i]:
            j = i + 1
            own = text[i:j]
            while own < prefix[j]:
                before[j] = i
                j = after[j]
                own = text[i:j]
            prefix[i], after[i] = own, j
    members = Counter(prefix)
    free, end = {}, n  # each group's next free place
    for word in sorted(members, reverse=True):
        end -= members[word]
        free[word] = end
    order = [i for i in range(n) if not text[i]] + [-1] * (n - members[b""])
    placed = [not byte for byte in text]
    for i in order:  # filled further on while it is read
        j = i - 1
        while j >= 0 and not placed[j]:
            word = prefix[j]
            order[free[word]] = j
            free[word] += 1
            placed[j] = True
            j = before[j]
    return order


def byte_units(text: str | None) -> tuple[bytes, np.ndarray, np.ndarray]:
    data = (text or "").encode()
    edges = np.arange(len(data) + 1, dtype=np.int64)
    return data, edges[:-1], edges[1:]


# Bytes of UTF-8 stay below 255, so that all can move up by one and leave zero for the ends.
UP = bytes(min(b + 1, 255) for b in range(256))


def later_windows(own: list[tuple], size: int) -> list[tuple[list, list]]:
    """For each passage (content, copies, id, first): windows seen earlier in another one, and all others."""
    out = [([], [0, len(content) - size] if copies > 1 else []) for content, copies, *_ in own]
    # All windows of a passage hold its middle, so one whose middle is found nowhere else shares none.
    every = b"\0".join(content for content, *_ in own)
    middles = [content[len(content) - size:size] for content, *_ in own]
    # In order of place, so that the smallest start of equal windows is their first place.
    places = sorted((p for p, middle in enumerate(middles) if every.find(middle) != every.rfind(middle)), key=lambda p: own[p][2:])
    if len(places) < 2:
        return out
    text = b"".join(own[p][0].translate(UP) + b"\0" for p in places)
    ends = np.cumsum([len(own[p][0]) + 1 for p in places])
    able = np.ones(len(text), bool)
    for end in ends.tolist():
        able[end - size:end] = False
    order = np.array(suffix_array(text))
    starts = order[able[order]]
    windows = [text[s:s + size] for s in starts.tolist()]
    new = np.flatnonzero([True, *map(ne, windows, windows[1:])])
    first = np.minimum.reduceat(starts, new).repeat(np.diff(np.r_[new, len(starts)]))
    seen = np.zeros(len(text), bool)
    seen[starts] = starts != first
    for p, end in zip(places, ends.tolist()):
        content, copies, *_ = own[p]
        flags = seen[end - len(content) - 1:end - size]
        out[p] = offsets(flags), offsets(~flags) if copies > 1 else []
    return out


def remove_earlier_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 100,
                           gram: int = 32) -> DataFrame:
    """(id, kept, n_bytes, n_removed, n_spans): UTF-8 bytes left when strings of ``size`` bytes stay only at their first place.

    The first place has the smallest id (null before all others), then the smallest start.  ``kept`` is binary, as a cut
    may fall inside a character.  Null counts as empty.  Rows with the same id are documents of
    their own, in an order that follows from their texts: of a row given twice, one keeps what a
    single one would, and the other loses every string of ``size`` bytes.  Other columns are
    not read.
    """
    def remove(batches):
        for batch in batches:
            rows = []
            for i, text, ranges in zip(batch["id"], batch["text"], batch["ranges"]):
                data = np.frombuffer((text or "").encode(), np.uint8)
                gone = covered(ranges, len(data))
                rows.append((i, data[~gone].tobytes(), len(data), int(gone.sum()), len(offsets(gone)) // 2))
            yield pd.DataFrame(rows, columns=["id", "kept", "n_bytes", "n_removed", "n_spans"])

    def cut(source):
        source = in_buckets(source)
        ranges = repeated_ranges(source, byte_units, size, gram, lambda own: later_windows(own, size), keep_first=True)
        key = source.schema["id"].dataType.simpleString()
        return with_ranges(source, ranges).mapInPandas(remove, f"id {key}, kept binary, n_bytes long, n_removed long, n_spans long")

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return for_each_row(source, cut).withColumnRenamed("id", id_col)


def documents_without_earlier_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, how many were removed in how many spans, and a checksum of the rest."""
    kept = remove_earlier_strings(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

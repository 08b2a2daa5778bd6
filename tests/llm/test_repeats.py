"""Repeated passages against brute force over small made-up corpora."""

from __future__ import annotations

import random

from clicklog.llm import suffix_dedup
from clicklog.llm.substring_dedup import remove_shared_passages
from clicklog.llm.suffix_dedup import remove_earlier_strings

WORDS, BYTES = 6, 20


def corpus(seed: int = 0) -> list[tuple]:
    """Made-up documents that share passages: (id, text), each id once."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    shared = [" ".join(word() for _ in range(12)) for _ in range(3)]
    return [(i, " ".join([word(), rng.choice(shared), word(), word()])) for i in range(1, 9)]


def without_earlier_strings(docs: list[tuple]) -> list[tuple]:
    """``docs`` in order of place."""
    seen, out = set(), []
    for key, text in docs:
        data, gone = text.encode(), set()
        for i in range(len(data) - BYTES + 1):
            window = data[i:i + BYTES]
            if window in seen:
                gone.update(range(i, i + BYTES))
            seen.add(window)
        out.append((key, bytes(b for i, b in enumerate(data) if i not in gone)))
    return out


def without_shared_passages(docs: list[tuple]) -> list[tuple]:
    texts = [text.split() for _, text in docs]
    windows = [tuple(t[i:i + WORDS]) for t in texts for i in range(len(t) - WORDS + 1)]
    again = {w for w in windows if windows.count(w) > 1}
    out = []
    for (key, _), t in zip(docs, texts):
        gone = {j for i in range(len(t) - WORDS + 1) if tuple(t[i:i + WORDS]) in again for j in range(i, i + WORDS)}
        out.append((key, " ".join(w for i, w in enumerate(t) if i not in gone)))
    return out


def check(spark, docs: list[tuple]) -> None:
    given = docs[::-1]
    order = lambda rows: sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    frame = spark.createDataFrame(given, "doc_id long, text string")
    kept = remove_earlier_strings(frame, size=BYTES, gram=8).select("doc_id", "kept").collect()
    assert order((r[0], bytes(r[1])) for r in kept) == order(without_earlier_strings(docs))
    kept = remove_shared_passages(frame, size=WORDS, gram=3).select("doc_id", "text").collect()
    assert order(map(tuple, kept)) == order(without_shared_passages(docs))


def test_unique_ids(spark):
    check(spark, corpus())


def test_row_given_twice(spark):
    docs = corpus()
    check(spark, docs[:1] + docs)


def test_null_id(spark):
    docs = corpus()
    check(spark, [(None, docs[0][1])] + docs)


def test_only_passages_that_share_a_window_are_sorted(monkeypatch):
    sizes, sort = [], suffix_dedup.suffix_array
    monkeypatch.setattr(suffix_dedup, "suffix_array", lambda text: sizes.append(len(text)) or sort(text))
    strangers = [(b"abcdeANCHORfghij", 1, 1, 0), (b"klmnoANCHORpqrst", 3, 2, 0)]
    assert suffix_dedup.later_windows(strangers, 12) == [([], []), ([], [0, 4])] and not sizes
    late = (b"bcdeANCHORfghijk", 1, 3, 0)  # its first four windows are those of the first passage from its second on
    assert suffix_dedup.later_windows([*strangers, late], 12) == [([], []), ([], [0, 4]), ([0, 3], [])] and sizes == [34]

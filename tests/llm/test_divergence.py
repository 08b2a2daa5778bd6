"""Distances between sources against a term-by-term sum over made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from clicklog.llm import divergence

RNG = random.Random(11)
TERMS = ["alpha", "Beta", "gamma", "ÉCOLE", "été", "漢字", "delta", "rare", "x"]
SCHEMA = "doc_id long, lang string, source string, text string, uses string, n string"


def expected(rows: list[tuple], least: int, top: int) -> set[tuple]:
    uses, docs = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
    for _, lang, source, text, *_ in rows:
        terms = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t)
                 for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        uses[lang or ""][source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang, sources in uses.items():
        kept = [t for t, n in docs[lang].items() if n >= least]
        whole = sum(sources.values(), Counter())
        share = lambda counts: {t: 1 + 10**9 * (counts[t] + 5) // (sum(counts[k] for k in kept) + 5 * len(kept)) for t in kept}
        q, p = share(whole), {source: share(counts) for source, counts in sources.items()}
        for a in p:
            pairs = [(sum(abs(p[a][t] - p[b][t]) for t in kept), b) for b in p if b != a]
            terms = [(p[a][t] - q[t], t) for t in kept if sources[a][t] and p[a][t] > q[t]]
            for part, found in ("pair", pairs), ("term", terms):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:top if part == "term" else None]
                out |= {(lang, a, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)}
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    text = lambda: " ".join(RNG.choices(TERMS, weights=range(9, 0, -1), k=RNG.randint(0, 12))) + "!9"
    some = [(i, RNG.choice(["en", "fr", None]), RNG.choice(["web", "news", "mail", None, ""]), text(), "x", "x") for i in range(150)]
    alone = [(200, "en", "silent", None, "x", "x"), (201, "de", "only", "wort", "x", "x"), (202, "it", "a", "", "x", "x"),
             (203, "it", "b", None, "x", "x"), (204, "fr", "web", "alpha " * 50_000, "x", "x")]
    return some + some[:5] + alone


@pytest.mark.parametrize("block, at_once", [(20_000, 500_000), (2, 3)])
def test_distances_match_a_sum_over_all_terms(spark, monkeypatch, rows, block, at_once):
    monkeypatch.setattr(divergence, "TERMS_PER_BLOCK", block)
    monkeypatch.setattr(divergence, "COUNTED_AT_ONCE", at_once)
    got = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA), least_docs=8, top=3)
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected(rows, 8, 3))


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0

"""The subsequence kernel against a plain count, and what is learned from made-up sentences."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np

from clicklog.llm import toxicity

RNG = random.Random(5)
WORDS = ["".join(RNG.choices("abcdefghij", k=6)) for _ in range(2000)]


def plain_kernel(a: str, b: str) -> float:
    """Weights of all three-letter subsequences that span at most six places, between marks for both ends."""
    def weights(word):
        marked, out = "<" + word + ">", defaultdict(float)
        for i, j, k in combinations(range(len(marked)), 3):
            if k - i < toxicity.SPAN:
                out[marked[i], marked[j], marked[k]] += toxicity.DECAY ** (k - i - 2)
        return out

    x, y = weights(a), weights(b)
    product = lambda u, v: sum(w * v.get(t, 0) for t, w in u.items())
    return product(x, y) / (product(x, x) * product(y, y)) ** 0.5


def test_kernel_counts_gapped_subsequences():
    marks, words = ["idiot", "aaaa", "loser", "x"], ["idiot", "idxiot", "aaa", "resol", "iddiot", "losers", "zzz"]
    expected = [[plain_kernel(word, mark) for mark in marks] for word in words]
    assert np.allclose(toxicity.Landmarks(marks).kernel(words), expected)
    assert expected[1][0] > toxicity.ALIKE > expected[3][2]


def test_sentences_are_told_apart():
    marks = toxicity.Landmarks(["idiot", "loser"])
    found = marks.sentences("Fine. You idiot, you idiiot! Ok? A LOSER\n")
    assert [{mark: round(value, 9) for mark, value in s.items()} for s in found] == [{0: 1.0}, {1: 1.0}]
    assert marks.sentences("") == marks.sentences(" \n") == marks.sentences("all fine.") == marks.sentences("... 12 --") == []


def sentence(*extra: str) -> str:
    return " ".join(RNG.sample([*RNG.choices(WORDS, k=12), *extra], 12 + len(extra))) + "."


def test_toxic_texts_are_found_by_their_worst_sentence(spark):
    # Made-up insults; each toxic text holds one among clean sentences.
    insults = ["dimwit", "numbskull", "blockhead"]
    text = lambda *extra: " ".join([sentence(), sentence(*extra), sentence()])
    rows = [(text(RNG.choice(insults)), 1) for _ in range(90)] + [(text(), 0) for _ in range(200)]
    training = spark.createDataFrame(rows + rows[:10] + [(None, 1), ("dimwit", None)], "text string, toxic int")
    cases = [text("Dimwit"), text("dimmwit"), text("num-bskull"), text() * 2000 + text("blockhead"), text(), text() * 2000, None, "", " "]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(cases)], "doc_id long, text string, toxic string")
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, training).collect()}
    assert [got[i].score >= 0.5 for i in range(len(cases))] == [True] * 4 + [False] * 5
    assert all(r.toxic == "kept" for r in got.values()) and got[6].score == got[7].score == 0
    assert toxicity.score_toxicity(docs.limit(0), training).count() == 0
    assert {r.score for r in toxicity.score_toxicity(docs, training.where("toxic = 0")).collect()} == {0.0}

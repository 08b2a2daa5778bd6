"""The Merkle manifest against a tree built by hand, with odd rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from clicklog.llm import merkle

SCHEMA = "doc_id long, lang string, text string, root string, size long, at long, node string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The top, and for each leaf its siblings from the bottom up."""
    proofs, place, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        runs = [level[i:i + 8] for i in range(0, len(level), 8)]
        for i, p in enumerate(place):
            proofs[i] += [node for k, node in enumerate(runs[p // 8]) if k != p % 8]
            place[i] = p // 8
        level = [sha(*run) for run in runs]
    return level[0], proofs


def proved(spark, rows):
    docs = spark.createDataFrame([(*row, "x", 1, 1, "x") for row in rows], SCHEMA)
    return merkle.merkle_proofs(docs.withColumn("leaf", merkle.row_digest("doc_id", "lang", "text")))


@pytest.mark.parametrize("stretch", [8, 4096])
def test_proofs_match_a_tree_built_by_hand(spark, monkeypatch, stretch):
    monkeypatch.setattr(merkle, "STRETCH", stretch)
    rows = [(i, "en", f"Text {i}") for i in range(75)] + [(i, "é", "") for i in range(9)] + [(5, None, None), (7, "de", "ü" * 50_000)]
    by_lang = {lang: [leaf(*row) for row in sorted(r for r in rows if r[1] == lang)] for lang in [None, "de", "en", "é"]}
    trees = {lang: tree(leaves) for lang, leaves in by_lang.items()}
    root, above = tree([top for top, _ in trees.values()])
    expected = {own: (top, root, sha(*siblings, *rest)) for (lang, leaves), rest in zip(by_lang.items(), above)
                for top, proofs in [trees[lang]] for own, siblings in zip(leaves, proofs)}
    got = proved(spark, rows).withColumns({"digest": merkle.proof_digest("proof"), "folded": merkle.fold("leaf", "proof"),
                                           "wrong": merkle.fold(F.sha2("text", 256), "proof")}).collect()
    assert {r.leaf: (r.subroot, r.root, r.digest) for r in got} == expected and len(got) == len(rows)
    assert all(r.folded == root != r.wrong and (r.size, r.at, r.node) == (1, 1, "x") for r in got)


def test_repeated_and_missing_ids_are_leaves_of_their_own(spark):
    rows = [(None, "en", "a"), (3, "en", "b"), (3, "en", "b"), (3, "en", "c"), (None, None, None)]
    in_order = [leaf(None, "en", "a"), *sorted([leaf(3, "en", "b")] * 2 + [leaf(3, "en", "c")])]
    got = proved(spark, rows).collect()
    assert len(got) == 5 and {r.root for r in got} == {sha(leaf(None, None, None), sha(*in_order))}


def test_one_row_and_none(spark):
    only = proved(spark, [(1, "en", "a")]).head()
    assert only.leaf == only.subroot == only.root and only.proof == []
    assert proved(spark, []).count() == 0


def test_a_value_cannot_pass_for_two(spark):
    docs = spark.createDataFrame([("a", "1:b"), ("a1:1:b", ""), (None, "-"), ("-", None)], "a string, b string")
    assert docs.select(merkle.row_digest("a", "b").alias("leaf")).distinct().count() == 4

"""Each operator on small made-up rows: planted cases, odd rows, and brute-force results."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest

from clicklog.llm import (decontaminate, embedding_links, graph, language_id, line_dedup, packing, page_text, repeats, simhash,
                          substring_dedup, suffix_dedup, toxicity)

RNG = random.Random(3)
WORDS = ["".join(RNG.choices("abcdefghij", k=5)) for _ in range(3000)]
SCHEMA = "doc_id long, text string, n_lines string, id string"  # the last two clash with names used inside


def words(n: int) -> str:
    return " ".join(RNG.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts() -> list:
    shared, long = words(60), words(6000)
    return [None, "", "  \n\t", "x", words(200) + " " + shared + " " + words(20), shared + " " + words(50), long, long,
            words(300), "\n".join(["same line"] * 9), "Ünï çödé " + words(40), shared.upper()]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "a", "b") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r[0]: r for r in df.collect()}


def test_shared_passages_match_brute_force(docs, none, texts):
    got = by_id(substring_dedup.remove_shared_passages(docs))
    lists = [(t or "").split() for t in texts]
    seen = Counter(tuple(w[i:i + 35]) for w in lists for i in range(len(w) - 34))
    for i, w in enumerate(lists):
        gone = {p + k for p in range(len(w) - 34) if seen[tuple(w[p:p + 35])] > 1 for k in range(35)}
        assert (got[i].text, got[i].n_removed) == (" ".join(x for k, x in enumerate(w) if k not in gone), len(gone))
    assert substring_dedup.remove_shared_passages(none).count() == 0


def test_earlier_strings_match_brute_force(docs, none, texts):
    got, seen = by_id(suffix_dedup.remove_earlier_strings(docs)), set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = set()
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone.update(range(p, p + 100))
            seen.add(data[p:p + 100])
        assert bytes(got[i].kept) == bytes(b for k, b in enumerate(data) if k not in gone)
    assert suffix_dedup.remove_earlier_strings(none).count() == 0


def test_suffix_array_is_sorted():
    for _ in range(50):
        text = bytes(RNG.choices(b"ab", k=RNG.randint(0, 40))) * 2 + b"\x00"
        assert suffix_dedup.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_suffix_array_of_several_strings():
    for _ in range(200):
        text = b"".join(bytes(RNG.choices(b"abc", k=RNG.randint(0, 9))) + b"\x00" for _ in range(RNG.randint(1, 6)))
        key = lambda i: [(byte, 0 if byte else i + k) for k, byte in enumerate(text[i:])]
        assert suffix_dedup.suffix_array(text) == sorted(range(len(text)), key=key)


@pytest.mark.parametrize("broadcast", [0, 10])
def test_crowded_anchors_lose_nothing(spark, monkeypatch, broadcast):
    shared = words(60)
    docs = spark.createDataFrame([(i, f"{words(40)} {shared} {words(40)}") for i in range(12)], "doc_id long, text string")
    operators = substring_dedup.remove_shared_passages, suffix_dedup.remove_earlier_strings
    whole = [by_id(remove(docs)) for remove in operators]
    monkeypatch.setattr(repeats, "MOST_COMPARED", 3)
    monkeypatch.setattr(repeats, "MOST_BROADCAST", broadcast)
    assert [by_id(remove(docs)) for remove in operators] == whole
    assert all(row.n_removed == 60 for row in whole[0].values())


def test_benchmark_hits(spark, docs, none, texts):
    item = " ".join(texts[8].split()[100:130])
    items = spark.createDataFrame([(1, item), (2, "Never seen, " + words(20)), (3, None), (4, "ünï-çödé"), (1, item)],
                                  "item_id long, text string")
    got = {r.doc_id: r for r in decontaminate.benchmark_hits(docs, items).collect()}
    assert (got[8].n_words, got[8].n_hit, got[8].items) == (300, 30, ["1"])
    assert (got[10].n_hit, got[10].items) == (0, [])  # only A-Z are lower-cased
    assert all(r.n_hit == 0 for i, r in got.items() if i != 8) and len(got) == len(texts)
    assert decontaminate.benchmark_hits(none, items).count() == 0
    assert decontaminate.benchmark_hits(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_repeated_lines(spark, none):
    rows = [(1, "a\nb\nc\nd", "x", "y"), (2, "z\nb\nc\nd\ne", "x", "y"), (3, "b\nc", "x", "y"), (4, None, "x", "y"), (5, "", "x", "y"),
            (6, "k\nk\nk\nk\nk", "x", "y"), (None, "b\nc\nd", "x", "y")]
    got = by_id(line_dedup.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)))
    assert {k: r.text for k, r in got.items()} == {1: "a", 2: "z\ne", 3: "b\nc", 4: None, 5: "", 6: "k", None: "b\nc\nd"}
    assert (got[2].n_lines, got[2].n_removed, got[4].n_lines, got[5].n_lines) == (5, 3, 0, 1)
    assert line_dedup.drop_repeated_lines(none).count() == 0


def test_lines_of_rows_that_share_an_id(spark):
    rows = [(5, "a\nb\nc", "x", "y"), (5, "k1\nk2\nk3\nk4", "x", "y"), (7, "a\nb\nc\nd", "x", "y"), (5, "a\nb\nc", "x", "y")]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.text, r.id) for r in got) == [(5, "", "y"), (5, "a\nb\nc", "y"), (5, "k1\nk2\nk3\nk4", "y"), (7, "d", "y")]


def test_close_fingerprints_are_linked(spark, none):
    base = 0x0123456789ABCDEF
    prints = [base, base ^ 1, base ^ (7 << 40), base ^ (1 | 1 << 20 | 1 << 50), base ^ 0xF0F, -1, -8, 0]
    got = {tuple(r) for r in simhash.close_pairs(spark.createDataFrame([(p,) for p in prints], "fp long"), 3).collect()}
    assert got == {(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    assert simhash.near_duplicate_groups(none).count() == 0


def test_copies_and_wordless_texts_group(docs):
    got = {r.id: r.component for r in simhash.near_duplicate_groups(docs).collect()}
    assert (got[7], got[1], got[2], got[11], got[8]) == (6, 0, 0, 11, 8)


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 40)] + [(1, 2), (5, 5)], "a long, b long")
    got = {r.id: r.component for r in graph.connected_components(links).collect()}
    assert got == {**{i: 10 for i in range(10, 41)}, 1: 1, 2: 1}


def test_packing_places_every_token_once(docs, none, texts):
    assert [len(p) for p in packing.portions(["a" * 600_000] * 5)] == [2, 2, 1]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack_documents(docs, path).toPandas()
    encode = packing.WordEncoder(path)
    for i, text in enumerate(texts):
        ids = encode.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert rows[rows.doc_id == i].length.sum() == len(ids) + 1
        assert encode.encode([text or ""]) == [np.array(ids, "<u4").tobytes()]
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= packing.CAPACITY
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // packing.CAPACITY) + 1
    assert packing.pack_documents(none, path).count() == 0


@pytest.mark.parametrize("block_bytes", [4_000_000, 3_000])
def test_embedding_links_match_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(embedding_links, "BLOCK_BYTES", block_bytes)
    gen = np.random.default_rng(5)
    x = gen.normal(size=(300, 16))
    x[200:] = x[gen.integers(0, 20, 100)] + gen.normal(size=(100, 16)) * 0.15
    x[50], x[52] = x[51], x[51] * 2
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [])]
    got = by_id(embedding_links.embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>")))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    assert [got[i].n_links for i in range(300)] == (near.sum(1) - 1).tolist()
    assert all(got[i].component == min(got[j].component for j in np.flatnonzero(near[i])) for i in range(300))
    assert all((got[i].n_links, got[i].component) == (0, i) for i in range(900, 904))


def test_blocks_of_embeddings_are_stored_once(spark, monkeypatch):
    """Blocks meet by being read together, which takes one block in each partition and no copies of them in a shuffle."""
    monkeypatch.setattr(embedding_links, "BLOCK_BYTES", 3_000)
    x = np.random.default_rng(6).normal(size=(300, 16)).astype("f4")
    rows = [(i, 1, v.tolist()) for i, v in enumerate(x)]
    planted = embedding_links.planted_blocks(spark.createDataFrame(rows, "first long, copies long, v array<float>"))
    held = [len(own) for own in planted.rdd.glom().collect()]
    assert len(held) > 10 and max(held) == 1
    stored = planted.collect()
    assert sorted(i for r in stored for i in r.ids) == list(range(300))
    assert all(embedding_links.pickle.loads(r.tree)[0].dtype == np.float32 for r in stored)


def test_embeddings_may_share_an_id(spark):
    rows = [(7, [1.0, 0.0], "a"), (7, [0.0, 1.0], "b"), (8, [0.0, 2.0], "c"), (None, [-1.0, 0.0], "d"), (9, [-1.0, 0.01], "e"),
            (3, [0.0, 0.0, 1.0], "f")]
    given = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string")
    got = embedding_links.embedding_links(given).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        (7, 0, 7), (7, 1, 7), (8, 1, 7), (None, 1, None), (9, 1, None), (3, 0, 3)]))
    assert embedding_links.embedding_links(given.limit(0)).count() == 0


def test_languages_are_told_apart(spark):
    a = lambda: " ".join(RNG.choices(["the", "thing", "with", "and"], k=40))
    b = lambda: " ".join(RNG.choices(["der", "und", "schön", "nicht"], k=40))
    training = spark.createDataFrame([("en", a()) for _ in range(5)] + [("de", b()) for _ in range(5)] + [(None, a()), ("en", None)],
                                     "lang string, text string")
    docs = spark.createDataFrame([(1, a()), (2, b()), (3, None), (4, "12 ½² !?"), (5, "")], "doc_id long, text string")
    got = {r.doc_id: r.language.lang for r in language_id.identify_languages(docs, training).collect()}
    assert got == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und"}
    assert {r.language.lang for r in language_id.identify_languages(docs, training.limit(0)).collect()} == {"und"}


def test_insults_are_found_with_letters_inserted(spark):
    # Made-up sentences; the two insults are the only words peculiar to toxic ones.
    insults = ["dimwit", "numbskull"]
    rows = [(words(30) + " " + RNG.choice(insults) + " " + words(10), 1) for _ in range(60)] + [(words(40), 0) for _ in range(200)]
    training = spark.createDataFrame(rows + [(None, 1), ("x", None)], "text string, toxic int")
    docs = spark.createDataFrame([(1, words(50) + " dimwit."), (2, "a dimmwit"), (3, words(50)), (4, None), (5, "")], "doc_id long, text string")
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, training).collect()}
    assert got[1] > 0.5 and got[2] > 0.5 and got[3] < 0.5 and got[4] == got[5] == 0
    assert {r.score for r in toxicity.score_toxicity(docs, training.limit(0)).collect()} == {0.0}


def test_main_text_of_pages(spark):
    page = ('<body><div class="cookie-notice">We use cookies</div><nav><a href=/>Home</a></nav><div class="post-content"><h1>A &amp; B</h1>'
            "<p>One  <b>two</b><br>three.<p>Four five six seven.</div><script>var p='<p>no</p>'</script><footer>(c)</footer>")
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "only text")], "page_id long, html string")
    got = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    assert got == {1: "A & B\nOne two three.\nFour five six seven.", 2: "", 3: "", 4: "only text"}


def test_stray_quotes_in_tags_lose_no_text(spark):
    pages = ["<h1>Head</h1><p title=it's>One two three.</p><p>Don't stop here.</p>", '<h1>Head</h1><p class="a"">One two three.</p><p>Don\'t stop here.</p>',
             "<h1>Head</h1><p title=\"a>b\" x='>'>One two three.</p><p>Don't stop here.</p>", "<p " * 20_000]
    docs = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    got = {r.page_id: r.text for r in page_text.extract_text(docs).collect()}
    assert [got[i] for i in range(3)] == ["Head\nOne two three.\nDon't stop here."] * 3


def test_only_the_attribute_hidden_hides_a_block():
    shown = ['style="overflow:hidden"', 'aria-hidden="false"', "title='a hidden valley'", "data-x=hidden", 'class="a" title = "x hidden"']
    hiding = ["hidden", "HIDDEN", 'hidden=""', 'class="a" hidden', "title='x'hidden", "hidden/"]
    for attributes in shown + hiding:
        block = page_text.read_page(f"<p {attributes}>text</p>")[0][1]
        assert block.hidden == (attributes in hiding), attributes

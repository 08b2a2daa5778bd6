"""Byte-level BPE against the library that the rank files are made for."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pytest
import tiktoken

from clicklog.llm import byte_bpe

RNG = random.Random(7)
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def reference(ranks_file):
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts() -> list[str]:
    mixed = ["".join(RNG.choices("ab cde's'll 12\n\t.!éж漢😀\x1c\x85\xa0", k=RNG.randint(0, 80))) for _ in range(3000)]
    long = ["a" * 70_000, "abcabcab" * 2000 + "x", " " * 5000 + "x", "=-" * 3000, "".join(RNG.choices("abcdefgh", k=9000)), "漢字" * 3000]
    return ["", " ", "\n\n", "\x00", "<|endoftext|>", "I'LL can't", *mixed, *long, *mixed[:5]]


def test_ids_are_those_of_the_reference_library(ranks_file, reference):
    encoder, texts = byte_bpe.ByteEncoder(ranks_file), odd_texts()
    got = encoder.encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [reference.encode_ordinary(text) for text in texts]
    assert [encoder.decode(ids) for ids in got] == [text.encode() for text in texts]
    assert max(map(len, encoder.known)) <= byte_bpe.LENGTH_KEPT


def test_pairs_are_found_in_a_crowded_table():
    ranks = {bytes([b]): b for b in range(256)} | {bytes([a, b]): 256 + 16 * a + b for a in range(16) for b in range(16)}
    table = byte_bpe.PairTable(ranks)
    first, second = np.meshgrid(np.arange(-1, 20), np.arange(-1, 20))
    known = (first >= 0) & (first < 16) & (second >= 0) & (second < 16)
    assert (table.find(first, second) == np.where(known, 256 + 16 * first + second, byte_bpe.NONE)).all()


def test_columns_of_texts(spark, ranks_file, reference):
    texts = [None, "", "Some text, some text."] + ["Some text, some text."]
    docs = spark.createDataFrame([(t, "kept") for t in texts], "text string, ids string")
    rows = docs.select("text", "ids", byte_bpe.encode_texts("text", ranks_file).alias("tokens"))
    got = rows.withColumn("back", byte_bpe.decode_ids("tokens", ranks_file)).collect()
    for row in got:
        assert np.frombuffer(row.tokens, "<u4").tolist() == reference.encode_ordinary(row.text or "")
        assert bytes(row.back) == (row.text or "").encode() and row.ids == "kept"
    assert len(got) == 4 and docs.limit(0).select(byte_bpe.encode_texts("text", ranks_file)).count() == 0

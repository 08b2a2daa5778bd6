"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows: list[tuple]):
    """Made-up documents from (doc_id, text, lang)."""
    return spark.createDataFrame([(i, t, lang, "made up", len(t or "")) for i, t, lang in rows], DOCUMENTS)


def test_documents_stay_where_no_language_can_be_learned(spark):
    texts = [(1, "a few plain words"), (2, "12 34 ..."), (3, None), (4, "ein paar Worte")]
    for lang in (None, "en"):
        docs = documents(spark, [(*t, lang) for t in texts])
        kept = corpus_pipeline.known_language(spark, docs, "")
        assert kept.columns == docs.columns
        assert sorted(r["doc_id"] for r in kept.collect()) == [1, 4]


def test_one_document_of_each_group_of_near_duplicates_stays(spark):
    text, other = "the same few words in every copy", "something else that nobody has copied so far"
    docs = documents(spark, [(1, text, "en"), (1, text, "en"), (None, other, "en"), (2, text, "en"), (None, other, "en")])
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert sorted(r["text"] for r in kept.collect()) == sorted([text, other])

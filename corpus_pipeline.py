"""Prepare a document corpus for training: filter, clean, de-duplicate, decontaminate and pack it.

Each stage takes the documents that the one before it kept.  All but the last return the
columns of ``documents``; the last returns where each piece lies in the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklog.llm import decontaminate, language_id, line_dedup, packing, simhash
from clicklog.llm.row_keys import with_row_key
from clicklog.session import work_path
from clicklog.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: null texts and texts without a letter.

    Without labels to learn from, no language is found for any text; those with a letter stay.
    """
    found = language_id.identify_languages(docs, language_id.training_texts(docs), into="__language")
    has_letter = F.col("text").rlike(r"\p{L}")
    return found.where((F.col("__language.lang") != language_id.UNDETERMINED) | has_letter).drop("__language")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of lines seen before; a document of which nothing is left goes."""
    kept = line_dedup.drop_repeated_lines(docs).where("n_removed = 0 OR trim(text) != ''")
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the first by id, null before all others."""
    rows = with_row_key(docs, into="__row")
    extra = simhash.near_duplicate_groups(rows, "__row").where("id != component").select(F.col("id").alias("__row"))
    return rows.join(extra, "__row", "left_anti").select(docs.columns)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    rows = with_row_key(docs, into="__row")
    hit = decontaminate.benchmark_hits(rows, read_table(spark, sf_dir, "benchmark"), "__row").where("n_hit > 0")
    return rows.join(hit.select("__row"), "__row", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("language ID", known_language), ("line dedup", without_repeated_lines),
          ("near-duplicate removal", without_near_duplicates), ("decontamination", without_benchmark_text),
          ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_path(spark, "corpus", spark.sql("SELECT uuid()").head()[0])
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

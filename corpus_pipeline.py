"""From raw documents to token ids: five stages, each written as Parquet and read again by the next.

Every stage takes (spark, documents, folder of tables) and works on all that the
stage before it kept. All but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadflow.llm.benchmark_leaks import find_benchmark_leaks
from roadflow.llm.bpe import encode_texts, read_definition
from roadflow.llm.document_jobs import held_out
from roadflow.llm.language_id import UNDETERMINED, identify_languages, learn_languages
from roadflow.llm.near_duplicates import near_duplicate_groups
from roadflow.llm.repeated_lines import remove_repeated_lines
from roadflow.llm.tables import kept_table, source_table


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the labelled documents teach.

    Text that is null or without letters goes, and so does text in any other language: it shows by
    a code that is longer than the text itself. Without labelled documents nothing is left.
    Repeated rows share their fate.
    """
    trees = learn_languages(docs.where(~held_out()).select("text", "lang"))
    # The decision stands apart from the documents' own columns, which may have any names.
    told = identify_languages(docs.select(F.struct("*").alias("document"), "text"), trees)
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= 0.5) & (F.col("bits_per_byte") <= 8)
    return told.where(known).select("document.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without line runs seen before, and without those that hold nothing else, null texts included."""
    return remove_repeated_lines(docs).where(F.col("text").rlike(r"\S")).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies.

    Rows are told apart by id and text, so repeated ids and null ids keep no copies; a null id is the
    smallest. Of rows with equal id and text one stays. Texts without words are nobody's copy.
    """
    keyed = docs.select(F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("digest")).alias("row"), "text")
    kept = kept_table(near_duplicate_groups(keyed, "row").where("row = component_id").groupBy("row.id", "row.digest").agg(
        F.count("*").alias("copies")), "kept-documents")
    chosen = lambda rows: docs.join(rows, docs["doc_id"].eqNullSafe(rows["id"]) & (F.xxhash64(docs["text"]) == rows["digest"]), "left_semi")
    # Only rows that repeat are compared as a whole.
    return chosen(kept.where("copies = 1")).unionAll(chosen(kept.where("copies > 1")).dropDuplicates(["doc_id", "text"]))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item. All rows of an id go if one of them does; null and empty texts stay."""
    leaks = find_benchmark_leaks(docs, source_table(spark, folder, "benchmark")).select(F.col("doc_id").alias("leak_id")).distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["leak_id"]), "left_anti")


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, by the vocabulary word_bpe_49k.json in the folder TOKENIZER_DIR; none for a null text."""
    return encode_texts(docs, read_definition(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("language identification", known_languages),
    ("line deduplication", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark_items),
    ("tokenisation", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table; returns doc_id and ids."""
    docs = source_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = kept_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

"""Jobs over the ``documents`` table: each takes (spark, folder of tables) and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadflow.llm.benchmark_leaks import find_benchmark_leaks
from roadflow.llm.bpe import read_definition, round_trip
from roadflow.llm.curriculum import in_training_order, mixed_curriculum
from roadflow.llm.language_id import identify_languages, learn_languages
from roadflow.llm.manifest import dataset_manifest, field_digest, folded, proof_digest
from roadflow.llm.near_duplicates import near_duplicate_groups
from roadflow.llm.repeated_chunks import remove_repeated_chunks
from roadflow.llm.repeated_lines import remove_repeated_lines
from roadflow.llm.repeated_spans import remove_repeated_spans
from roadflow.llm.tables import in_small_batches, source_table

# Weights of sources at the start and at the end of training; over all of it they weigh 5, 2 and 1.
SOURCE_SCHEDULES = ((7.5, 2.5), (1.0, 3.0), (0.5, 1.5))


def repeated_span_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats elsewhere in strings of 400 bytes, and a digest of what remains."""
    found = remove_repeated_spans(source_table(spark, folder, "documents"))
    lengths = F.aggregate(
        F.transform("removed", lambda edge, i: F.when(i % 2 == 0, -edge).otherwise(edge)), F.lit(0).cast("long"), lambda a, b: a + b)
    return found.select(
        "doc_id", (F.octet_length("kept") + lengths).cast("long").alias("n_bytes"), lengths.alias("n_removed"),
        (F.size("removed") / 2).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the line runs deleted that an earlier document, or its own earlier part, holds already."""
    return remove_repeated_lines(source_table(spark, folder, "documents")).select("doc_id", "text")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that have an earlier copy, and how many bytes that took away."""
    return remove_repeated_chunks(source_table(spark, folder, "documents")).select("doc_id", "text", "removed_bytes")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document's shingle set and the smallest document it is linked to as a near copy."""
    return near_duplicate_groups(source_table(spark, folder, "documents"))


def held_out(id_column: str = "doc_id"):
    """True for the quarter of documents that language models never learn from."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit(""))) % 4 == 2


def language_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language as predicted from its text, by trees learnt on three quarters of the documents."""
    documents = source_table(spark, folder, "documents").select("doc_id", "text", "lang")
    trees = learn_languages(documents.where(~held_out()).select("text", "lang"))
    return identify_languages(documents.select("doc_id", "text"), trees).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def token_round_trip(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Number of tokens of every document, and digests of its token ids and of the text decoded from them."""
    # The vocabulary's path may be given; it is word_bpe_49k.json in TOKENIZER_DIR otherwise.
    definition = read_definition(spark, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    documents = in_small_batches(source_table(spark, folder, "documents"))
    return documents.select("doc_id", round_trip(F.col("text"), definition).alias("tokens")).select("doc_id", "tokens.*").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains, and how closely they agree."""
    return find_benchmark_leaks(source_table(spark, folder, "documents"), source_table(spark, folder, "benchmark"))


def source_curriculum(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix half as large again as the documents takes from each of them, in the order of training."""
    mixed = in_training_order(mixed_curriculum(source_table(spark, folder, "documents"), SOURCE_SCHEDULES, share=1.5))
    return mixed.select(
        "doc_id", "size", "source_size", "target", F.aggregate("visits", F.lit(0).cast("long"), lambda n, v: n + v["words"]).alias("taken"),
        F.transform("visits", lambda v: v["time"]).alias("times"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Digests and proof of every document in a manifest by source, and whether a copy altered in part still fits it.

    A fifth of the documents, chosen by id, is checked as if its text had been put in lower case.
    """
    fields = lambda text: field_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    altered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = source_table(spark, folder, "documents").select("doc_id", "source", fields(F.col("text")).alias("intact"), F.when(altered, fields(lowered)).alias("altered"))
    listed = dataset_manifest(documents, F.col("intact"), F.col("source"), F.col("doc_id"))
    root = folded(F.coalesce("row.altered", "leaf"), F.col("path"))
    return listed.select("row.doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), root.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))

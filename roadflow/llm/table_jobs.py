"""Jobs over the tables of embeddings and conversations: each takes (spark, folder of tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadflow.llm.conversations import render_conversations
from roadflow.llm.main_text import extract_main_text
from roadflow.llm.nearest_vectors import nearest_vectors
from roadflow.llm.tables import kept_table, source_table
from roadflow.llm.vector_codes import encode_vectors, learn_codebooks, whole_vectors


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other embeddings of each one whose id is divisible by 20."""
    return nearest_vectors(source_table(spark, folder, "embeddings"), lambda vec_id: vec_id % 20 == 0)


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that no longer one continues, as one training text."""
    return render_conversations(source_table(spark, folder, "conversations"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The text of every web page's article, and its length in characters."""
    found = extract_main_text(source_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as eight numbers of codebook entries, with the error of that, its own and its label's in all."""
    embeddings = source_table(spark, folder, "embeddings").select("vec_id", "embedding", "label")
    vectors = whole_vectors(embeddings, "vec_id", "embedding", 8)
    books = learn_codebooks(vectors)
    coded = kept_table(encode_vectors(vectors.withColumn("row", F.col("row").dropFields("embedding")), books), "vector-codes").select("row.*", "code", "error")
    by_label = coded.groupBy(F.col("label").alias("name")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("name"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))

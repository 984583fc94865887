"""Stored answers to submitted range questions, each question answered once.

Every run writes its answers to ``<store>/run=<n>``, replacing what an earlier
attempt of the same run left there, and answers only questions that no run
before it has answered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators.requests import answer_requests
from roadflow.streaming.store import numbered_folders

ANSWER_SCHEMA = "request_id long, query int, status string, value double, subject string, route string, run int"


def read_answers(spark: SparkSession, store: str, before: int | None = None) -> DataFrame:
    """All stored answers, or those of the runs ``before`` a given one."""
    runs = [n for n in numbered_folders(spark, store, "run=", complete_only=True) if before is None or n < before]
    if not runs:
        return spark.createDataFrame([], ANSWER_SCHEMA)
    return spark.read.schema(ANSWER_SCHEMA).parquet(store).where(F.col("run").isin(runs))


def answer_new_requests(
    spark: SparkSession, requests: DataFrame, stats: DataFrame, positions: DataFrame, store: str, run: int
) -> None:
    """Answer the ``requests`` without a stored answer, invalid and empty ones included, as run number ``run``."""
    answered = read_answers(spark, store, before=run).select("request_id").distinct()
    new = requests.join(answered, "request_id", "left_anti")
    answer_requests(new, stats, positions).write.mode("overwrite").parquet(f"{store}/run={run}")

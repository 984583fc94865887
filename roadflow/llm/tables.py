"""Tables that jobs keep between steps: written below the session's shared checkpoint folder and read again.

A written table cuts the lineage and survives lost executors. It stays until
the folder's owner clears it, because lazily evaluated results read it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from roadflow.session import fresh_run_folder


def kept_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once and return it as read from the shared folder."""
    path = fresh_run_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def source_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, after limiting what a Python worker gets at once, since texts are far longer than usual rows.

    Limits that the session has set itself stay.
    """
    conf = df.sparkSession.conf
    for key, usual, limit in (("maxRecordsPerBatch", "10000", "2000"), ("maxBytesPerBatch", "67108864b", "8m")):
        if conf.get(f"spark.sql.execution.arrow.{key}") == usual:
            conf.set(f"spark.sql.execution.arrow.{key}", limit)
    return df


def row_key(*columns: str) -> Column:
    """One long that tells rows apart by their content; equal rows share it, nulls are allowed."""
    return F.xxhash64(*[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns])

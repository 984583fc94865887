"""Project tables stored as one Parquet file (or folder) per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, partitions: int | None = None) -> DataFrame:
    """Read a table with its declared schema (no inference, no schema merging).

    ``partitions`` deals the rows out anew, for tables stored in fewer splits than a job can use.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    table = reader.parquet(table_path(folder, name))
    return table.repartition(partitions) if partitions else table

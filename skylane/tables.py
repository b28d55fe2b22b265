"""Reading the input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read `<root>/<name>.parquet`; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stream_source(root: str, name: str) -> str:
    """The path by which a stream reads `<root>/<name>.parquet`, be it one file or a folder of files.

    It is a pattern that fits this name alone, since streams refuse the plain path of a single file.
    """
    return f"{root.rstrip('/')}/{{{name}}}.parquet"

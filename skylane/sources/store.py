"""First-write-wins tables: append only keys that are not stored yet."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table, or None when nothing was written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def append_new_keys(rows: DataFrame, path: str, key: str | list[str] | None) -> DataFrame:
    """Append the rows whose key is not stored yet and return what was appended.

    Rows must already hold one row per key (the first write among them).
    The anti join against the stored keys makes a rerun, or a restart after
    a failed run, add nothing twice: a job that failed before its commit
    left no files, and one that committed is skipped by the anti join.
    Without a key this is a plain append.
    """
    spark = rows.sparkSession
    stored = read_stored(spark, path)
    new = rows
    if key is not None and stored is not None:
        keys = [key] if isinstance(key, str) else list(key)
        new = rows.join(stored.select(*keys), keys, "left_anti")
    new.write.mode("append").parquet(path)
    return new

"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, root) and returns a DataFrame; root is the folder
of the tables. The result of a stage is written and read again before the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylane.llm.exact_dedup import drop_exact_duplicates
from skylane.llm.near_dedup import drop_near_duplicates
from skylane.llm.packing import pack_documents
from skylane.llm.source_mixing import mix_sources
from skylane.llm.toxicity import drop_toxic
from skylane.session import scratch_path
from skylane.tables import read_table


def toxicity(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a model fitted on the table `labels` finds toxic."""
    return drop_toxic(docs, read_table(spark, root, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of equal texts keep the one with the smallest doc_id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near duplicates keep the one with the smallest doc_id."""
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents so that sources reach their target weights."""
    return mix_sources(docs)


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 2048."""
    return pack_documents(docs)


STAGES = [("toxicity", toxicity), ("exact_dedup", exact_dedup), ("near_dedup", near_dedup),
          ("mixing", mixing), ("packing", packing)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table `documents`."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Exact duplicates by progressive refinement: length, then a hash of the beginning, then the whole text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylane.session import cut_lineage
from skylane.tables import read_table

PREFIX_CHARS = 128

#: What `exact_duplicate_report` returns, as DuckDB SQL over the table `documents`.
EXACT_DUPLICATES_SQL = r"""
WITH t AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents
), g AS (
  SELECT text_sha256, min(doc_id) AS keep_id, count(*) AS group_size FROM t GROUP BY text_sha256
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM t JOIN g USING (text_sha256)
"""


def normalised(text: Column) -> Column:
    """Null as empty, and every run of ASCII white space as one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _digest(norm: str) -> Column:
    return F.unhex(F.sha2(norm, 256))


def _hashed_and_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """doc_id, digest of the documents that got as far as the whole text; digest, keep_id, group_size of shared texts."""
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("norm"))
    keys = cut_lineage(texts.select("doc_id", F.length("norm").alias("chars"),
                                    F.xxhash64(F.substring("norm", 1, PREFIX_CHARS)).alias("prefix")))
    same_length = _shared(keys, ["chars"])
    same_prefix = _shared(keys.join(same_length, "chars", "left_semi"), ["chars", "prefix"])
    survivors = keys.join(same_prefix, ["chars", "prefix"], "left_semi").select("doc_id").distinct()
    hashed = cut_lineage(texts.join(survivors, "doc_id", "left_semi").select("doc_id", _digest("norm").alias("digest")))
    return hashed, cut_lineage(hashed.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                               .where("group_size > 1"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document that shares its text with another: doc_id, keep_id, group_size.

    Texts are equal when identical after `normalised`; keep_id is the smallest
    doc_id of the group. Each step keeps only documents that still share their
    key with another one, so whole texts are hashed and shuffled (as digests)
    only for those with equal length and beginning. Empty and null texts form
    one group. Rows that repeat a doc_id count as members; rows without a
    doc_id are left out. An empty table gives an empty result.
    """
    hashed, groups = _hashed_and_groups(docs, id_col, text_col)
    return hashed.join(groups, "digest").select("doc_id", "keep_id", "group_size")


def _shared(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The key values that more than one row has, stored, so that a join with them may split a frequent one."""
    return cut_lineage(rows.groupBy(*keys).agg(F.count("*").alias("rows")).where("rows > 1").select(*keys))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without those whose text an earlier doc_id already has.

    Columns stay as they are. Rows without a doc_id stay; rows that repeat a
    doc_id stay or go together.
    """
    dropped = exact_duplicates(docs).where("doc_id <> keep_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def duplicate_report(docs: DataFrame) -> DataFrame:
    """Every row of docs with the doc_id that stays in its place, the group's size and the text's digest.

    Rows meet their group by the digest, so rows that repeat a doc_id stay apart.
    """
    texts = docs.select("doc_id", normalised(F.col("text")).alias("norm")).select("doc_id", _digest("norm").alias("digest"))
    keep_id = F.coalesce("keep_id", "doc_id")
    return texts.join(_hashed_and_groups(docs)[1], "digest", "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("doc_id") == keep_id).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """The duplicate report of all documents."""
    return duplicate_report(read_table(spark, root, "documents").select("doc_id", "text"))

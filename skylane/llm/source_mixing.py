"""Mixing sources to target weights: each document repeated by its source's rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylane.session import cut_lineage
from skylane.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
SEEDS = 32


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   most: float = MOST_REPEATS) -> DataFrame:
    """Add to one row per source (source, source_size) the words that the mix should take from it.

    Sources in code-point order, null last, get the weights in turn and share
    the sum of all sizes. A target stops at `most` times its source's size and
    the excess is shared again by weight. The final shares are
    min(level * weight, most * size): with sources sorted by most * size / weight,
    those up to some point are full and the level of the rest follows from
    running sums, so no loop is needed. The windows see one row per source.
    """
    place = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          ((F.row_number().over(place) - 1) % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(most))
    ranked = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = ranked.rowsBetween(Window.unboundedPreceding, -1)
    rest = ranked.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    return (totals.withColumn("weight", weight).withColumn("limit", limit)
            .withColumn("full_at", F.col("limit") / F.col("weight"))
            .withColumn("level", level)
            # the first source that its level does not fill sets the level; those after it have lower ones
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
            .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))))
            .select("source", "source_size", "target"))


def mix_rates(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """Per document its size in words and the copies the mix takes: doc_id, size, source_size, target, copies.

    A source's rate is target / size. Each document is taken floor(rate) times
    and once more if a number hashed from its doc_id and a seed lies below the
    rate's fraction. Of SEEDS seeds, each source uses the one whose total comes
    nearest to its target, found in one aggregation. Results depend only on the
    rows, so reruns agree. Null texts and texts without words have size 0 and
    still follow the rate of their source; sources without words are not taken.
    """
    sized = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    targets = (targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                                  .otherwise(F.lit(0.0)))
               .withColumnRenamed("source", "of"))
    rows = sized.join(targets, F.col("source").eqNullSafe(F.col("of")))
    extra = lambda seed: (F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(-1)), seed), F.lit(1 << 30))
                          < (F.col("rate") - F.floor("rate")) * (1 << 30))
    totals = rows.groupBy("of").agg(
        F.first("source_size").alias("source_size"), F.first("target").alias("target"), F.first("rate").alias("rate"),
        *(F.sum(F.when(extra(F.lit(i)), F.col("size")).otherwise(0)).alias(f"extra_{i}") for i in range(SEEDS)))
    miss = lambda i: F.abs(F.floor("rate") * F.col("source_size") + F.col(f"extra_{i}") - F.col("target"))
    nearest = F.array_min(F.array(*(F.struct(miss(i).alias("miss"), F.lit(i).alias("seed")) for i in range(SEEDS))))
    seeds = totals.select("of", "source_size", "target", "rate", nearest["seed"].alias("seed"))
    return (sized.join(seeds, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "size", "source_size", "target",
                    (F.floor("rate") + extra(F.col("seed")).cast("int")).cast("int").alias("copies")))


def mix_sources(docs: DataFrame) -> DataFrame:
    """The mixed corpus: every document as often as `mix_rates` takes it, columns unchanged.

    Rows that repeat a doc_id share one decision and each of them is repeated by it.
    """
    copies = (mix_rates(docs).where("copies > 0").groupBy(F.col("doc_id").alias("_mixed_id"))
              .agg(F.max("copies").alias("_copies")))
    return (docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_mixed_id")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*docs.columns))


def source_mix_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its size, its source's size and target, and the words that the mix takes of it."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return mix_rates(docs).select("doc_id", "size", "source_size", "target",
                                  (F.col("size") * F.col("copies")).alias("taken"))

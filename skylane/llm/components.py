"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylane.session import cut_lineage

LINKS_PER_PART = 500_000


def connected_components(links: DataFrame) -> DataFrame:
    """id and component (the smallest id reachable) of every end of a link (columns a and b).

    Every round sends each vertex to its smallest neighbour, follows two such
    steps, and replaces the links by those between the vertices reached. The
    links left shrink fast, also for long chains; only tables in the shared
    folder pass from round to round. They are kept in as many partitions as the
    links need, not as many as the texts that these came from.
    """
    links = cut_lineage(links.select("a", "b").where("a <> b").distinct())
    parts = links.count() // LINKS_PER_PART + 1
    stored = lambda rows: cut_lineage(rows.coalesce(parts))
    links = links.coalesce(parts)
    members = links.select(F.explode(F.array("a", "b")).alias("id")).distinct().coalesce(parts).withColumn("component", F.col("id"))
    while not links.isEmpty():
        both = links.select(F.explode(F.array(F.struct(F.col("a").alias("at"), F.col("b").alias("to")),
                                              F.struct(F.col("b").alias("at"), F.col("a").alias("to"))))
                            .alias("link")).select("link.*")
        # coalesced before each shuffle, so that it writes few files
        step = stored(both.groupBy("at").agg(F.min("to").alias("to")).select("at", F.least("at", "to").alias("to")))
        further = step.select(F.col("at").alias("to"), F.col("to").alias("end"))
        step = stored(step.join(further, "to").select("at", F.col("end").alias("to")))
        members = stored(_moved(members, step, "component"))
        links = stored(_moved(_moved(links, step, "a").coalesce(parts), step, "b").coalesce(parts).where("a <> b").distinct())
    return members


def _moved(rows: DataFrame, step: DataFrame, column: str) -> DataFrame:
    """rows with the values of a column replaced by where `step` leads from them."""
    names = rows.columns
    return (rows.join(step.withColumnRenamed("at", column), column, "left")
            .withColumn(column, F.coalesce("to", column)).select(*names))

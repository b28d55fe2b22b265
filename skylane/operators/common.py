"""Small building blocks reused across operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  latest: bool = False) -> DataFrame:
    """One row per key: the row that sorts first by `order` (last if latest).

    Expressed as a min_by/max_by aggregate, so each map task keeps only its
    best row per key before the shuffle (partial aggregation): a key repeated
    millions of times costs one row per task, not one task for all of them.
    """
    payload = [c for c in df.columns if c not in keys]
    pick = F.max_by if latest else F.min_by
    return (df.groupBy(*keys)
              .agg(pick(F.struct(*payload), F.struct(*order)).alias("_first"))
              .select(*keys, "_first.*"))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """unionByName of all frames."""
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out

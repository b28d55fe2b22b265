"""Exact nearest neighbours among binary codes by incremental multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylane.session import cut_lineage
from skylane.tables import read_table

SEGMENT_BITS = 16
BLOCK_ROWS = 1 << 16
QUERY_ROWS = 1 << 10
BUNDLE_PARTS = 1 << 6
QUERIES_AT_ONCE = 32


def sign_codes(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """id and code of each vector: one bit per entry, 1 where it is positive, filled up to whole segments.

    Null entries count as 0. Rows without an id, a vector or an entry have no code and are left out.
    """
    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = [np.asarray(v, dtype=float) > 0 for v in batch["vector"]]
            yield pd.DataFrame({"id": batch["id"], "code": [
                np.packbits(np.pad(b, (0, -len(b) % SEGMENT_BITS))).tobytes() for b in bits]})

    return (rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
            .where("id is not null and size(vector) > 0").mapInPandas(coded, "id long, code binary"))


@lru_cache(maxsize=None)
def flips(weight: int) -> np.ndarray:
    """All segment values with `weight` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), weight)], dtype=np.int64)


class SegmentIndex:
    """Codes of one block, with their row numbers listed by the value of each segment."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray):
        self.ids, self.codes = ids, codes
        self.rows = [np.argsort(segment, kind="stable") for segment in codes.T]
        self.first = [np.searchsorted(segment[rows], np.arange((1 << SEGMENT_BITS) + 1))
                      for segment, rows in zip(codes.T, self.rows)]

    def at_radius(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of query and row with exactly `radius` different bits in some segment."""
        pairs = []
        for segment, rows, first in zip(queries.T, self.rows, self.first):
            probes = segment.astype(np.int64)[:, None] ^ flips(radius)
            start, count = first[probes].ravel(), (first[probes + 1] - first[probes]).ravel()
            query = np.repeat(np.repeat(np.arange(len(queries)), probes.shape[1]), count)
            within = np.arange(len(query)) - np.repeat(np.cumsum(count) - count, count)
            pairs.append((query, rows[np.repeat(start, count) + within]))
        return tuple(map(np.concatenate, zip(*pairs)))

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, row and distance of the k nearest rows of each query, ties by smaller id.

        With m segments, a row within m * (r + 1) - 1 bits of the query differs by
        at most r bits in some segment. So once segments have been searched up to
        radius r, a query whose k-th verified distance is no more than that is done.
        """
        segments = self.codes.shape[1]
        open_queries = np.arange(len(queries))
        found = [np.zeros(0, np.int64)] * 3
        done: list[list[np.ndarray]] = []
        worst = np.full(len(queries), 1 << 30)
        for radius in range(SEGMENT_BITS + 1):
            query, row = self.at_radius(queries[open_queries], radius)
            query = open_queries[query]
            distance = np.bitwise_count(queries[query] ^ self.codes[row]).sum(axis=1, dtype=np.int64)
            near = distance <= worst[query]
            found = [np.concatenate(x) for x in zip(found, (query[near], row[near], distance[near]))]
            order = np.lexsort((self.ids[found[1]], found[2], found[0]))
            found = [x[order] for x in found]
            again = (np.diff(found[0], prepend=-1) == 0) & (np.diff(found[1], prepend=-1) == 0)
            found = [x[~again] for x in found]
            rank = np.arange(len(found[0])) - np.searchsorted(found[0], found[0])
            found = [x[rank < k] for x in found]
            last = rank[rank < k] == k - 1
            worst[found[0][last]] = found[2][last]
            finished = worst <= segments * (radius + 1) - 1
            if radius == SEGMENT_BITS:
                finished[:] = True
            ready = finished[found[0]]
            done.append([x[ready] for x in found])
            found = [x[~ready] for x in found]
            open_queries = open_queries[~finished[open_queries]]
            if not len(open_queries):
                break
        return tuple(map(np.concatenate, zip(*done)))


def dealt(base: DataFrame, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables keyed by (block, bundle), so that each row of base meets each query under one key.

    A key has about BLOCK_ROWS rows of base and at most BUNDLE_PARTS parts of
    about QUERY_ROWS queries, whatever the size of the tables.
    """
    blocks = base.count() // BLOCK_ROWS + 1
    parts = queries.count() // QUERY_ROWS + 1
    bundles = (parts - 1) // BUNDLE_PARTS + 1
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.groupBy(deal(parts).alias("part")).agg(F.collect_list(F.struct("id", "code")).alias("queries"))
    return (base.withColumn("block", deal(blocks)).withColumn("bundle", each(bundles)),
            asked.withColumn("bundle", F.pmod("part", F.lit(bundles))).withColumn("block", each(blocks)))


def nearest_codes(base: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k rows of base nearest to each query by Hamming distance: query_id, rank, id, distance.

    Both tables have id and code, all codes of one width. Rows are dealt by a
    hash into blocks of bounded size and queries into bundles; each pair of a
    block and a bundle is searched by a segment index, and the best k of all
    blocks are merged. Ties go to the smaller id. A query that is itself a row
    of base finds itself. Fewer than k rows in base give fewer neighbours; an
    empty table gives an empty result.
    """
    base, queries = cut_lineage(base), cut_lineage(queries)
    rows, asked = dealt(base, queries)
    schema = "query_id long, id long, distance int"

    def searched(key: tuple, rows: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
        results = []
        if len(rows) and len(parts):
            index = SegmentIndex(rows["id"].to_numpy(), _segments(rows["code"]))
            for part in parts["queries"]:
                ids = np.array([q["id"] for q in part])
                codes = _segments([q["code"] for q in part])
                for start in range(0, len(ids), QUERIES_AT_ONCE):
                    query, row, distance = index.nearest(codes[start:start + QUERIES_AT_ONCE], k)
                    results.append(pd.DataFrame({"query_id": ids[start + query], "id": index.ids[row],
                                                 "distance": distance}))
        return pd.concat(results) if results else pd.DataFrame(columns=["query_id", "id", "distance"])

    found = (rows.groupBy("block", "bundle").cogroup(asked.groupBy("block", "bundle"))
             .applyInPandas(searched, schema))
    best = F.slice(F.array_sort(F.collect_list(F.struct("distance", "id"))), 1, k)
    return (found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best"))
            .select("query_id", (F.col("pos") + 1).alias("rank"), "col.id", "col.distance"))


def _segments(codes) -> np.ndarray:
    return np.frombuffer(b"".join(map(bytes, codes)), dtype=np.uint16).reshape(len(codes), -1)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings, by sign code, of every embedding whose vec_id is divisible by 20."""
    codes = cut_lineage(sign_codes(read_table(spark, root, "embeddings")))
    return nearest_codes(codes, codes.where("id % 20 = 0"))

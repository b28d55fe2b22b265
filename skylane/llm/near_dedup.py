"""Near duplicates by HyperMinHash: compressed registers, bands, estimated and then exact similarity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylane.llm.components import connected_components
from skylane.llm.text import arrow_slices, mix, shingle_sets
from skylane.session import cut_lineage
from skylane.tables import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BUCKETS = 512
#: Sets of similarity s share a band with probability 1 - (1 - s ** 6) ** 42: 0.9997 at 0.75, 0.03 at 0.3.
BAND_REGISTERS = 6
BANDS = 42
#: Bands in which sets meet first; 0.94 of the pairs at 0.75 share one of them, so most links are found there.
FIRST_BANDS = 14
ZERO_BITS, MANTISSA_BITS = 4, 4
#: Share of registers that agree by chance for sets of like size: equal zero counts (1/3) and mantissas.
CHANCE = 1 / 3 / (1 << MANTISSA_BITS)
#: How many standard errors an estimate may lie below the threshold before a pair is passed over.
SLACK = 3.5
LEAST_ESTIMATE = SIMILAR_PERCENT / 100 - SLACK * (SIMILAR_PERCENT * (100 - SIMILAR_PERCENT) / 1e4 / BUCKETS) ** 0.5
BLOCK_MEMBERS = 2000

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of BUCKETS 8-bit registers per set of hashes; zeros for an empty set.

    A bucket keeps the smallest of the hashes dealt to it, as its number of
    leading zeros (ZERO_BITS bits) and the MANTISSA_BITS bits after the first one.
    Buckets that stay empty, as in small sets, are filled from further deals of
    the same set, with 2, 4, 8 ... hashes per element. In each bucket two sets
    agree with a probability equal to their Jaccard similarity.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values = np.concatenate(sets) if len(owner) else np.zeros(0, np.uint64)
    lowest = np.full(len(sets) * BUCKETS, _EMPTY)
    deal = 0
    while len(owner):
        fresh = np.full(len(lowest), _EMPTY)
        for again in range(2 ** deal):
            hashed = mix(values + np.uint64(((deal << 32) + again + 1) * 0xD6E8FEB86659FD93 % (1 << 64)))
            slots = owner * BUCKETS + (hashed & np.uint64(BUCKETS - 1)).astype(np.int64)
            np.minimum.at(fresh, slots, hashed >> np.uint64(8))
        lowest = np.where(lowest == _EMPTY, fresh, lowest)
        open_sets = (lowest.reshape(-1, BUCKETS) == _EMPTY).any(axis=1)
        owner, values = owner[open_sets[owner]], values[open_sets[owner]]
        deal += 1
    length = np.frexp(lowest.astype(np.float64))[1].astype(np.int64)  # bits up to the first one
    zeros = np.clip(56 - length, 0, (1 << ZERO_BITS) - 1).astype(np.uint64)
    mantissa = (lowest << (np.uint64(9) + zeros)) >> np.uint64(64 - MANTISSA_BITS)
    packed = ((zeros << np.uint64(MANTISSA_BITS)) | mantissa).astype(np.uint8).reshape(-1, BUCKETS)
    packed[sizes == 0] = 0
    return packed


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity estimated from rows of registers, less the agreement expected by chance."""
    return np.clip(((a == b).mean(axis=1) - CHANCE) / (1 - CHANCE), 0, 1)


def first_shared_band(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of the first band in which rows of registers agree; 0 also where they share none."""
    agree = (a == b)[:, :BANDS * BAND_REGISTERS].reshape(-1, BANDS, BAND_REGISTERS)
    return agree.all(axis=2).argmax(axis=1)


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_a and set_b (128 bits that identify the set), registers."""
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in arrow_slices(batch, "text"):
                sets = shingle_sets(rows.column("text").to_pylist(), SHINGLE_WORDS)
                sums = [np.array([mix(s ^ np.uint64(salt)).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
                        for salt in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, sums),
                     pa.array([r.tobytes() for r in registers(sets)], pa.binary())],
                    ["doc_id", "n_shingles", "set_a", "set_b", "registers"])

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").where("doc_id is not null").mapInArrow(
        signed, "doc_id long, n_shingles long, set_a long, set_b long, registers binary")


def band_members(sets: DataFrame) -> DataFrame:
    """turn (the band's number), band, id for every band of registers that a set shares with another one."""
    keys = F.array(*(F.xxhash64(F.lit(i), F.substring("registers", 1 + i * BAND_REGISTERS, BAND_REGISTERS))
                     for i in range(BANDS)))
    rows = sets.select("id", F.posexplode(keys).alias("turn", "band"))
    # stored before the join, so that a frequent band may be split there
    shared = cut_lineage(rows.groupBy("band").agg(F.count("*").alias("members")).where("members > 1").select("band"))
    return rows.join(shared, "band", "left_semi")


def _unpacked(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(map(bytes, column)), dtype=np.uint8).reshape(-1, BUCKETS)


def likely(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose estimated similarity doesn't rule the threshold out."""
    def estimated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                near = estimated_similarity(_unpacked(batch["left"]), _unpacked(batch["right"])) >= LEAST_ESTIMATE
                yield batch.loc[near, ["a", "b"]]

    of = lambda end, name: sets.select(F.col("id").alias(end), F.col("registers").alias(name))
    return pairs.join(of("a", "left"), "a").join(of("b", "right"), "b").mapInPandas(estimated, "a long, b long")


def similar(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets reach the similarity."""
    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in arrow_slices(batch, "left", "right"):
                both = [shingle_sets(rows.column(c).to_pylist(), SHINGLE_WORDS) for c in ("left", "right")]
                shared = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*both)])
                union = np.array([len(x) + len(y) for x, y in zip(*both)]) - shared
                yield rows.select(["a", "b"]).filter(pa.array(100 * shared >= SIMILAR_PERCENT * union))

    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = docs.select("doc_id", "text").join(involved, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    of = lambda end, name: texts.select(F.col("doc_id").alias(end), F.col("text").alias(name))
    return pairs.join(of("a", "left"), "a").join(of("b", "right"), "b").mapInArrow(verified, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id for every row with a doc_id.

    Two documents are linked when their sets of five-word shingles have a Jaccard
    similarity of at least 0.75; component_id is the smallest doc_id reachable.
    Texts without words, null ones included, are linked with nothing.

    Documents with equal sets are one from the start. Sets that share a band are
    candidates. In a band with many members, all pairs would grow with the square
    of their number, so members first meet the smallest id of a band, in a few of the
    bands, then a member drawn by a hash in all of them, and components are found
    after each. Pairs of one band that are still in different components are then
    compared one by one, first by their registers. No pair that shares a band is
    left out for the size of the band.
    """
    signed = cut_lineage(signatures(docs))
    sets = cut_lineage(signed.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles")
                       .agg(F.min(F.struct("doc_id", "registers")).alias("first"))
                       .select("set_a", "set_b", F.col("first.doc_id").alias("id"),
                               F.col("first.registers").alias("registers"), "n_shingles"))
    bands = cut_lineage(band_members(sets).join(sets.select("id", "n_shingles"), "id"))
    links, components = None, None
    for order in (F.col("id"), F.xxhash64("id", "band"), None):
        members = (bands.where(F.col("turn") < FIRST_BANDS).withColumn("component", F.col("id")) if components is None
                   else _open_bands(bands, components))
        pairs = likely(_with_leader(members, order), sets) if order is not None else _across(members, sets)
        found = cut_lineage(similar(cut_lineage(pairs), docs))
        links = found if links is None else links.unionByName(found)
        components = connected_components(links)
    named = sets.join(components, "id", "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    return signed.join(named, ["set_a", "set_b", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _open_bands(bands: DataFrame, components: DataFrame) -> DataFrame:
    """Members, with their components, of the bands that more than one component meets in."""
    members = cut_lineage(bands.join(components, "id", "left").withColumn("component", F.coalesce("component", "id")))
    mixed = (members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("band"))
    return members.join(mixed, "band", "left_semi")


def _with_leader(members: DataFrame, order) -> DataFrame:
    """Each member with the first of its band, where their components differ."""
    leaders = (members.groupBy("band").agg(F.min(F.struct(order.alias("order"), "id", "component")).alias("leader"))
               .select("band", F.col("leader.id").alias("b"), F.col("leader.component").alias("other")))
    return (members.join(leaders, "band").where("component <> other")
            .select(F.greatest("id", "b").alias("a"), F.least("id", "b").alias("b")).distinct())


def _across(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of one band in different components that `likely` would pass.

    Registers are compared in blocks, so that only promising pairs become rows.
    A band of more than BLOCK_MEMBERS is split and every two of its blocks meet
    in a group of their own, which bounds what a task holds; small bands share
    groups of about that size. A pair that shares several bands comes from the
    first one only; as its components differ, all of them are among the members.
    """
    sizes = cut_lineage(members.groupBy("band").agg(F.ceil(F.count("*") / BLOCK_MEMBERS).cast("int").alias("blocks")))
    groups = members.count() // BLOCK_MEMBERS + 1
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    rows = (members.join(sizes, "band").withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("turn", "band", "id", "component", "n_shingles", "block", F.least("block", "other").alias("low"),
                    F.greatest("block", "other").alias("high"), F.pmod("band", F.lit(groups)).alias("group")))

    def compared(group: pd.DataFrame) -> pd.DataFrame:
        low, high = group["low"].iloc[0], group["high"].iloc[0]
        group = group.sort_values("band")
        left, right = group[group["block"] == low], group[group["block"] == high]
        own, size, part, band = (right[c].to_numpy() for c in ("id", "n_shingles", "component", "band"))
        marks, found = _unpacked(right["registers"]), []
        first, end = (np.searchsorted(band, left["band"], side) for side in ("left", "right"))
        for id_, turn, n, component, mark, i, j in zip(left["id"], left["turn"], left["n_shingles"], left["component"],
                                                       _unpacked(left["registers"]), first, end):
            at = i + np.flatnonzero((part[i:j] != component) & ((own[i:j] > id_) | (low != high))
                                    & (100 * np.minimum(size[i:j], n) >= SIMILAR_PERCENT * np.maximum(size[i:j], n)))
            at = at[estimated_similarity(marks[at], mark) >= LEAST_ESTIMATE]
            at = at[first_shared_band(marks[at], mark) == turn]
            found.append(np.stack([np.maximum(own[at], id_), np.minimum(own[at], id_)], axis=1))
        return pd.DataFrame(np.concatenate(found) if found else np.zeros((0, 2), np.int64), columns=["a", "b"])

    return (rows.join(sets.select("id", "registers"), "id").groupBy("group", "low", "high")
            .applyInPandas(compared, "a long, b long"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without those that a path of links joins to a smaller doc_id; columns stay as they are.

    Rows without a doc_id stay, and rows that repeat a doc_id stay or go together.
    """
    dropped = near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its component of near duplicates; the one with the smallest doc_id is kept."""
    found = near_duplicates(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))

"""Packing documents into token sequences of fixed length by swap-based local search."""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tiktoken_ext.openai_public import r50k_pat_str

from skylane.llm.text import arrow_slices
from skylane.llm.token_count import byte_symbols
from skylane.session import cut_lineage
from skylane.tables import read_table

LENGTH = 2048
GROUP_PIECES = 8192
SEARCH_ROUNDS = 20


@lru_cache(maxsize=2)
def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE file at path (`tokenizers` JSON) as an encoder with the same ids.

    Ids must rise in the order of the merges, as they do in this kind of file.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    vocab, special = spec["model"]["vocab"], {t["content"]: t["id"] for t in spec["added_tokens"]}
    merged = [vocab["".join(pair)] for pair in spec["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path}: ids do not follow the order of merges")
    to_byte = {symbol: bytes([b]) for b, symbol in enumerate(byte_symbols())}
    ranks = {b"".join(map(to_byte.__getitem__, token)): i for token, i in vocab.items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=r50k_pat_str, mergeable_ranks=ranks, special_tokens=special)


def token_ids(encoding: tiktoken.Encoding, text: str | None, end_id: int = 0) -> np.ndarray:
    """Ids of a whole text, special strings inside it as their own ids, then end_id."""
    ids = encoding.encode_to_numpy(text or "", allowed_special="all")
    return np.append(ids, np.uint32(end_id)).astype("<u4")


def _cut(docs: DataFrame, vocabulary: str, length: int) -> DataFrame:
    """The pieces of cut_pieces with their ids as bytes: two an id where all of a piece's ids fit, else four."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(vocabulary)
        for batch in batches:
            for part in arrow_slices(batch, "text"):
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = token_ids(encoding, text)
                    edges = [0, *range(len(ids) % length or length, len(ids) + 1, length)]
                    rows += [(doc_id, i, a, b - a, ids[a:b].astype("<u2" if ids[a:b].max() < 1 << 16 else "<u4").tobytes())
                             for i, (a, b) in enumerate(zip(edges, edges[1:]))]
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)],
                                                 ["doc_id", "piece", "start", "length", "packed"])

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, packed binary")


def _with_ids(pieces: DataFrame) -> DataFrame:
    """pieces with their ids as an array in place of the column packed, unpacked a few at a time."""
    names = [c for c in pieces.columns if c != "packed"]

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in arrow_slices(batch, "packed"):
                lengths = rows.column("length").to_pylist()
                ids = [np.frombuffer(x, f"<u{len(x) // n}") for x, n in zip(rows.column("packed").to_pylist(), lengths)]
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths]), pa.int32()),
                                                 pa.array(np.concatenate(ids).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*map(rows.column, names), lists], [*names, "ids"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema if f.name != "packed")
    return pieces.mapInArrow(unpacked, f"{schema}, ids array<int>")


def cut_pieces(docs: DataFrame, vocabulary: str, length: int = LENGTH) -> DataFrame:
    """Each document's tokens in pieces: doc_id, piece, start, length, ids.

    Documents of up to `length` tokens are one piece. Longer ones are cut so
    that all pieces but the first are full. A null text is one piece with only
    the end id.
    """
    return _with_ids(_cut(docs, vocabulary, length))


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers: longest item first, each into the fullest bin that still takes it."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = bisect_left(room, (lengths[i], -1))
        if at < len(room):
            left, b = room.pop(at)
            bins[b].append(i)
        else:
            left, b = capacity, len(bins)
            bins.append([i])
        if left > lengths[i]:
            insort(room, (left - lengths[i], b))
    return bins


def improve(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Move items between underfull bins while the sum of squared fills rises, and drop bins that empty.

    Each round goes through the underfull bins from the fullest. A bin fills
    its room, as far as it can, from emptier bins: by taking an item, by giving
    one item for a longer one, or by giving one for two that are longer
    together. Taking from an emptier bin always raises the sum of squares, so
    no state comes back. Ends when a round changes nothing, no fewer bins are
    possible, or after SEARCH_ROUNDS rounds.
    """
    least = -(-sum(lengths) // capacity)
    fill = [sum(lengths[i] for i in b) for b in bins]
    for _ in range(SEARCH_ROUNDS):
        if len(bins) <= least:
            break
        changed = False
        order = sorted((b for b in range(len(bins)) if fill[b] < capacity), key=lambda b: -fill[b])
        place = {b: n for n, b in enumerate(order)}
        # items of underfull bins by length; entries go stale when an item moves and are then looked up anew
        items = sorted((lengths[i], i) for b in order for i in bins[b])
        home = {i: b for b in order for i in bins[b]}
        for b in order:
            room = capacity - fill[b]
            if not room or not bins[b]:
                continue
            swap = _best_swap(b, room, bins[b], items, lengths, home, place)
            if swap:
                given, taken = swap
                source = home[taken[0]]
                for i in taken:
                    bins[home[i]].remove(i)
                    fill[home[i]] -= lengths[i]
                    home[i] = b
                    bins[b].append(i)
                    fill[b] += lengths[i]
                if given is not None:
                    bins[b].remove(given)
                    bins[source].append(given)
                    home[given] = source
                    fill[b] -= lengths[given]
                    fill[source] += lengths[given]
                changed = True
        keep = [n for n, b in enumerate(bins) if b]
        bins, fill = [bins[n] for n in keep], [fill[n] for n in keep]
        if not changed:
            break
    return bins


def _best_swap(b: int, room: int, own: list[int], items: list[tuple[int, int]], lengths: list[int],
               home: dict[int, int], place: dict[int, int]) -> tuple[int | None, list[int]] | None:
    """The exchange that fills most of bin b's room: the item given or None, and the items taken from one emptier bin."""
    best, gain = None, 0
    for given in [None, *own]:
        most = room + (lengths[given] if given is not None else 0)
        least = most - room + gain
        at = bisect_left(items, (most + 1, -1)) - 1
        for length, i in reversed(items[max(0, at - 15):at + 1]):
            if length <= least:
                break
            if place[home[i]] > place[b]:
                best, gain = (given, [i]), length - (most - room)
                break
        if given is not None and gain < room:
            pair = _pair(b, most, most - room + gain, items, lengths, home, place)
            if pair:
                best, gain = (given, pair), sum(lengths[i] for i in pair) - (most - room)
        if gain == room:
            break
    return best


def _pair(b: int, most: int, least: int, items: list[tuple[int, int]], lengths: list[int],
          home: dict[int, int], place: dict[int, int]) -> list[int] | None:
    """Two items of one emptier bin that are together longer than least and at most most."""
    emptier: dict[int, int] = {}
    for length, i in items[:64]:
        source = home[i]
        if place[source] <= place[b]:
            continue
        if source in emptier and least < length + lengths[emptier[source]] <= most:
            return [emptier[source], i]
        emptier[source] = i
    return None


def pack_pieces(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add sequence_id and offset to pieces, using as few sequences of `length` tokens as the search finds.

    Pieces are dealt by a hash into groups of about GROUP_PIECES and each group
    is packed by itself, so memory per task is bounded and a group's last,
    partly filled sequence is the price. The search sees lengths only; places
    are joined to the pieces by a stored number, as a document may come more
    than once. An empty table gives an empty result.
    """
    pieces = cut_lineage(pieces.withColumn("number", F.monotonically_increasing_id()))
    groups = max(1, round(pieces.count() / GROUP_PIECES))

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece"], ignore_index=True)
        lengths = group["length"].tolist()
        sequence, offset = np.zeros(len(group), np.int64), np.zeros(len(group), np.int64)
        for n, members in enumerate(improve(best_fit(lengths, length), lengths, length)):
            at = 0
            for i in members:
                sequence[i], offset[i] = n, at
                at += lengths[i]
        first = int(group["group"].iloc[0]) << 32
        return group[["number"]].assign(sequence_id=sequence + first, offset=offset)

    places = (pieces.select("number", "doc_id", "piece", "length",
                            F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).alias("group"))
              .groupBy("group").applyInPandas(packed, "number long, sequence_id long, offset long"))
    return pieces.join(places, "number").drop("number")


def pack_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Tokenise, cut and pack documents: one row per piece with its token ids, its sequence and its place there.

    tokenizers is the folder of byte_bpe_50k.json, TOKENIZER_DIR unless given.
    Rows that repeat a doc_id are packed as often as they appear.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    pieces = pack_pieces(_cut(docs, os.path.join(folder, "byte_bpe_50k.json"), LENGTH))
    return _with_ids(pieces).select("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")


@F.pandas_udf(LongType())
def ids_crc32(ids: pd.Series) -> pd.Series:
    """CRC-32 of token ids as little-endian 32-bit numbers."""
    return ids.map(lambda x: zlib.crc32(x.astype("<u4").tobytes()))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum in place of each piece's ids."""
    return pack_documents(read_table(spark, root, "documents")).select(
        "doc_id", "piece", "start", "length", ids_crc32("ids").alias("ids_crc32"), "sequence_id", "offset")

"""Stretches of text that repeat with a period, found with an enhanced suffix array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from skylane.llm.suffixes import common_after, common_before, suffix_order
from skylane.llm.text import slices_by_bytes, word_hashes

LEAST_WORDS = 24
LEAST_REPEATS = 3
#: Of the suffixes that begin with the first word of a run's last square, two share at least so many words.
LEAST_DEPTH = min(max(LEAST_WORDS - 2 * p + 1, (LEAST_REPEATS - 2) * p + 1) for p in range(1, LEAST_WORDS))
CHECKED_SUFFIXES = 1 << 20

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def merged_parts(depths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where neighbouring parts of the sorted suffixes meet in one LCP interval: first slot, meeting slot, end slot.

    depths[k] is the common prefix of the suffixes in slots k - 1 and k. Slots
    from first to meeting and from meeting to end share depths[meeting] words;
    an interval of several children gives one entry for each child but the first.
    """
    apart = np.append(depths == 0, True)
    slots = np.flatnonzero(~apart[:-1] | ~apart[1:] | ~np.append(True, apart[:-2]))
    first, end = [0] * len(slots), [0] * len(slots)
    open_parts, open_depths, at = [], [-1], slots.tolist()
    for k, depth in enumerate(depths[slots].tolist()):
        while open_depths[-1] >= depth:
            open_depths.pop()
            end[open_parts.pop()] = at[k]
        first[k] = at[open_parts[-1]] if open_parts else 0
        open_parts.append(k)
        open_depths.append(depth)
    for k in open_parts:
        end[k] = len(depths)
    meets = depths[slots] > 0
    return np.array(first, np.int64)[meets], slots[meets], np.array(end, np.int64)[meets]


def branching_squares(order: np.ndarray, rank: np.ndarray, depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of every square xx whose next word differs from the first word of its second half.

    The suffixes at both halves then share exactly x, so they lie in different
    children of the LCP interval of that depth. Of every two parts that meet
    there, the suffixes i of the smaller one look for i + depth and i - depth in the other.
    """
    first, meets, end = merged_parts(depths)
    left = meets - first <= end - meets
    size = np.where(left, meets - first, end - meets)
    small, low, high = np.where(left, first, meets), np.where(left, meets, first), np.where(left, end, meets)
    found = []
    edges = np.searchsorted(np.cumsum(size), np.arange(0, size.sum() + CHECKED_SUFFIXES, CHECKED_SUFFIXES))
    for a, b in zip(edges, np.append(edges[1:], len(size))):
        part = np.repeat(np.arange(a, b), size[a:b])
        slot = small[part] + np.arange(len(part)) - np.repeat(np.cumsum(size[a:b]) - size[a:b], size[a:b])
        at, depth = order[slot], depths[meets[part]]
        for other, start in ((at + depth, at), (at - depth, at - depth)):
            place = rank[np.maximum(other, 0)]
            hit = (other >= 0) & (place >= low[part]) & (place < high[part])
            found.append(np.stack([start[hit], depth[hit]]))
    return tuple(np.concatenate(found, axis=1)) if found else (meets, meets)


def find_runs(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """start, length and smallest period of every run, by start and then period.

    A run keeps its period over at least LEAST_WORDS words and LEAST_REPEATS
    periods and no neighbour extends it. Each of its squares, moved left word by
    word, gives the whole run; the rightmost one is the branching one, so each
    run comes up once for its period and once for some of its multiples.
    """
    order, levels = suffix_order(codes)
    depths = np.zeros(len(codes), np.int64)
    depths[1:] = common_after(order[:-1], order[1:], levels)
    groups = np.flatnonzero(depths == 0)  # suffixes by their first word
    deep = np.maximum.reduceat(depths, groups) >= LEAST_DEPTH
    depths[~np.repeat(deep, np.diff(groups, append=len(depths)))] = 0
    square, period = branching_squares(order, levels[-1], depths)
    start = square - common_before(square, square + period, levels)
    length = square + 2 * period - start
    long = length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
    start, length, period = start[long], length[long], period[long]
    by = np.lexsort((period, length, start))
    start, length, period = start[by], length[by], period[by]
    smallest = np.append(True, (np.diff(start) != 0) | (np.diff(length) != 0))[:len(start)]
    start, length, period = start[smallest], length[smallest], period[smallest]
    by = np.lexsort((period, start))
    return start[by], length[by], period[by]


def runs_of_texts(texts: list[bytes]) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, with starts counted in its words, and its words without the repeats, joined by spaces."""
    words = [text.split() for text in texts]
    counts = np.array([len(w) for w in words])
    same = pd.factorize(word_hashes(texts, fold_case=False)[0])[0]
    # texts side by side, each with word codes of its own and an end mark of its own
    text = np.repeat(np.arange(len(texts)), counts)
    first = np.cumsum(counts + 1) - counts - 1
    codes = np.arange(len(same) + len(texts))
    codes[first + counts] = np.arange(len(texts))
    codes[np.arange(len(same)) + text] = len(texts) + text * (len(same) + 1) + same
    start, length, period = find_runs(codes)
    owner = np.searchsorted(first, start, "right") - 1
    runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - first[owner], length, period)], fields=list(_RUN))
    edges = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    repeats = np.zeros(len(codes) + 1, np.int64)
    np.add.at(repeats, start + period, 1)
    np.add.at(repeats, start + length, -1)
    kept = np.cumsum(repeats) == 0
    collapsed = [b" ".join(w if a == b else np.array(w, object)[kept[f:f + len(w)]].tolist())
                 for w, a, b, f in zip(words, edges, edges[1:], first)]
    return pa.ListArray.from_arrays(pa.array(edges), runs), pa.array(collapsed, pa.binary()).cast(pa.string())


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, runs (start, length, period in words) and the text with each run cut to its first period.

    Words are runs of characters other than ASCII white space and are compared
    as they are. `runs` is sorted by start and then period; a word is left out of
    `collapsed` if any run holds it after that run's first period. Null texts and
    texts without words have no runs and an empty `collapsed`. Rows are handled
    one by one, so repeated rows repeat their result, a null doc_id stays null,
    and an empty table gives an empty result.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in slices_by_bytes(texts):
                runs, collapsed = runs_of_texts([(t or "").encode() for t in texts[part]])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[part.start:part.stop], runs, collapsed],
                                                 ["doc_id", "runs", "collapsed"])

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(
        found, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")

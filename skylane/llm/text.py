"""Word and shingle hashing of whole text batches, without a Python loop over words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 << 20
#: Slices of Arrow batches: hashing takes about fifty bytes for each byte of text, and some kilobytes for each text.
SLICE_BYTES, TEXT_BYTES = 1 << 20, 1000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: nearby inputs give unrelated outputs."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(texts: list[bytes], fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of every text; words are runs of bytes other than ASCII white space.

    Returns the hashes of all words in order and the number of words of each
    text. With fold_case, A-Z count as a-z. A word's hash is a polynomial in
    its bytes, read off a running sum, so equal words agree wherever they stand.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    if fold_case:
        data = _LOWER[data]
    space = _IS_SPACE[data]
    before = np.concatenate(([True], space[:-1]))
    starts = np.flatnonzero(~space & before)
    ends = np.flatnonzero(space & ~before)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(data))[starts])
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    return hashes, counts


def combine(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for every run of `width` consecutive word hashes; none where there are fewer words."""
    runs = max(0, len(words) - width + 1)
    total = np.full(runs, width, dtype=np.uint64)
    for j in range(width):
        total += words[j:j + runs] * np.uint64(2 * j + 3)
        total = mix(total)
    return total


def shingle_sets(texts: list[str | None], width: int = 5) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles of `width` lower-cased words.

    A text with fewer words is one shingle of all its words; a null text or one
    without words has an empty set.
    """
    words, counts = word_hashes([(t or "").encode() for t in texts])
    runs = combine(words, width)
    sets, start = [], 0
    for n in counts.tolist():
        if n >= width:
            sets.append(np.unique(runs[start:start + n - width + 1]))
        else:
            sets.append(combine(words[start:start + n], n) if n else runs[:0])
        start += n
    return sets


def slices_by_bytes(texts: Iterable[str | None], limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of about `limit` characters, so that long texts don't pile up in memory."""
    start = size = end = 0
    for end, text in enumerate(texts, 1):
        size += len(text or "")
        if size >= limit:
            yield slice(start, end)
            start, size = end, 0
    if start < end:
        yield slice(start, end)


def arrow_slices(batch: pa.RecordBatch, *columns: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about SLICE_BYTES in the named text or binary columns; a row is never cut."""
    sizes = sum(np.asarray(pc.fill_null(pc.binary_length(batch.column(c)), 0), np.int64) + TEXT_BYTES for c in columns)
    edges = np.append(np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES, prepend=-1)), batch.num_rows)
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        yield batch.slice(start, end - start)

"""Passages that repeat across documents, found with a sparse suffix array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylane.llm.text import combine, slices_by_bytes, word_hashes
from skylane.session import cut_lineage
from skylane.tables import read_table

PASSAGE_WORDS = 50
ANCHOR_WORDS = 15
#: Runs of this many anchors share a selected one, so that every passage of PASSAGE_WORDS holds one.
WINDOW = PASSAGE_WORDS - ANCHOR_WORDS + 1
REACH = WINDOW - 1
NEIGHBOURS = 4

_SUFFIX = "key long, right binary, left binary, doc_id long, word long"
_SPAN = "doc_id long, first_word long, end_word long, also_in long"


def selected(runs: np.ndarray) -> np.ndarray:
    """One position for every WINDOW consecutive hashes, chosen by these alone, so that shared passages share positions.

    It is the first of the smallest hashes. Where a window begins within a
    repetition of that hash, as one repeated word gives, it is the repetition's
    last position. Windows with one hash throughout share every REACH-th position.
    """
    if not len(runs):
        return np.zeros(0, np.int64)
    size = min(WINDOW, len(runs))
    windows = np.lib.stride_tricks.sliding_window_view(runs, size)
    start = np.arange(len(windows))
    first = windows.argmin(axis=1) + start
    begins = np.flatnonzero(np.append(True, runs[1:] != runs[:-1]))
    repetition = np.searchsorted(begins, first, "right") - 1
    begin, end = begins[repetition], np.append(begins[1:], len(runs))[repetition] - 1
    spread = begin - (begin - first) // REACH * REACH
    return np.unique(np.where(first > start, first, np.where(end < start + size - 1, end, spread)))


def suffix_starts(docs: DataFrame) -> DataFrame:
    """doc_id, key, word: the selected suffixes of each text by their first ANCHOR_WORDS words."""
    def anchored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices_by_bytes(batch["text"]):
                words, counts = word_hashes([(t or "").encode() for t in batch["text"].iloc[part]])
                runs, rows, start = combine(words, ANCHOR_WORDS).view(np.int64), [], 0
                for doc_id, n in zip(batch["doc_id"].iloc[part], counts.tolist()):
                    if n >= PASSAGE_WORDS:
                        own = runs[start:start + n - ANCHOR_WORDS + 1]
                        at = selected(own)
                        rows.append(pd.DataFrame({"doc_id": doc_id, "key": own[at], "word": at}))
                    start += n
                if rows:
                    yield pd.concat(rows)

    return docs.select("doc_id", "text").where("doc_id is not null").mapInPandas(
        anchored, "doc_id long, key long, word long")


def with_context(starts: DataFrame, docs: DataFrame) -> DataFrame:
    """Add what follows the anchor (right) and what precedes it, read backwards (left): REACH words of 16 bits each.

    Whether the anchor is frequent is kept.
    """
    def framed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices_by_bytes(batch["text"]):
                rows = batch.iloc[part]
                words, counts = word_hashes([t.encode() for t in rows["text"]])
                short, out, start = words.astype(">u2"), [], 0
                for doc_id, found, n in zip(rows["doc_id"], rows["found"], counts.tolist()):
                    own = short[start:start + n]
                    back = own[::-1]
                    for x in found:
                        after, before = x["word"] + ANCHOR_WORDS, n - x["word"]
                        out.append((x["key"], own[after:after + REACH].tobytes(),
                                    back[before:before + REACH].tobytes(), doc_id, x["word"], x["frequent"]))
                    start += n
                yield pd.DataFrame(out, columns=["key", "right", "left", "doc_id", "word", "frequent"])

    found = starts.groupBy("doc_id").agg(F.collect_list(F.struct("key", "word", "frequent")).alias("found"))
    texts = docs.select("doc_id", "text").where("text is not null").dropDuplicates(["doc_id"])
    return texts.join(found, "doc_id").mapInPandas(framed, f"{_SUFFIX}, frequent boolean")


def context_words(contexts: pd.Series) -> np.ndarray:
    """One row of REACH words per context; -1, which no word is, past a text's end, and so on both sides at once."""
    lengths = contexts.map(len).to_numpy() // 2
    words = np.frombuffer(b"".join(bytes(c).ljust(2 * REACH, b"\0") for c in contexts), ">u2").reshape(-1, REACH).astype(np.int32)
    words[np.arange(REACH) >= lengths[:, None]] = -1
    return words


def common_prefix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words two arrays of contexts share, row by row, from their beginning."""
    differ = np.ones((len(a), REACH + 1), bool)
    differ[:, :-1] = (a != b) | (a < 0)
    return differ.argmax(axis=1)


def neighbour_matches(rows: pd.DataFrame) -> pd.DataFrame:
    """Spans of PASSAGE_WORDS or more that sorted suffixes share with those of the NEIGHBOURS next documents on each side."""
    doc, key, word = (rows[c].to_numpy() for c in ("doc_id", "key", "word"))
    right, left = context_words(rows["right"]), context_words(rows["left"])
    new = np.append(True, (doc[1:] != doc[:-1]) | (key[1:] != key[:-1]))
    runs = np.append(np.flatnonzero(new), len(rows))
    run = np.cumsum(new) - 1
    spans = []
    for step in range(1, NEIGHBOURS + 1):
        for mine, other in ((run >= step, runs[np.maximum(run - step + 1, 0)] - 1),
                            (run + step < len(runs) - 1, runs[np.minimum(run + step, len(runs) - 1)])):
            at = np.flatnonzero(mine)
            at = at[(key[at] == key[other[at]]) & (doc[at] != doc[other[at]])]
            before, after = common_prefix(left[at], left[other[at]]), common_prefix(right[at], right[other[at]])
            long = before + ANCHOR_WORDS + after >= PASSAGE_WORDS
            at, before, after = at[long], before[long], after[long]
            spans.append(pd.DataFrame({"doc_id": doc[at], "first_word": word[at] - before,
                                       "end_word": word[at] + ANCHOR_WORDS + after, "also_in": doc[other[at]]}))
    return pd.concat(spans).drop_duplicates(["doc_id", "first_word", "end_word"])


def sorted_matches(suffixes: DataFrame) -> DataFrame:
    """Sort all suffixes over the cluster and compare neighbours; the result holds spans.

    The ranges end anywhere, also within the suffixes of one frequent passage,
    so no task gets more than its share. Each task also returns the rows at its
    two ends, a few per task, and these are compared once more in one place.
    """
    order = ["key", "right", "left", "doc_id", "word"]
    columns = ["first_word", "end_word", "also_in", *order]

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tail, head = None, True
        for batch in batches:
            if not len(batch):
                continue
            if head:
                yield batch.iloc[:NEIGHBOURS].reindex(columns=columns)
                head = False
            rows = batch if tail is None else pd.concat([tail, batch])
            yield neighbour_matches(rows).reindex(columns=columns)
            # the last documents' suffixes still need what follows
            new = (rows["doc_id"] != rows["doc_id"].shift()) | (rows["key"] != rows["key"].shift())
            tail = rows.iloc[np.flatnonzero(new)[-NEIGHBOURS:][0]:]
        if tail is not None:
            yield tail.iloc[-NEIGHBOURS:].reindex(columns=columns)

    found = cut_lineage(suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
                        .mapInPandas(compared, f"first_word long, end_word long, also_in long, {_SUFFIX}"))
    edges = found.where("key is not null").select(*order).withColumn("all", F.lit(1))
    met = edges.groupBy("all").applyInPandas(
        lambda rows: neighbour_matches(rows.sort_values(order)), _SPAN)
    return found.where("key is null").select("doc_id", "first_word", "end_word", "also_in").unionByName(met)


def passage_windows(rows: pd.DataFrame) -> pd.DataFrame:
    """Every run of PASSAGE_WORDS words around each suffix's anchor: hash, doc_id, first_word."""
    right, left = context_words(rows["right"]), context_words(rows["left"])
    # read as one line: the words before, the anchor as one entry, the words after
    line = np.hstack([left[:, ::-1], np.zeros((len(rows), 1), np.int32), right]).astype(np.uint64)
    line[:, REACH] = rows["key"].to_numpy().view(np.uint64)
    hashes = np.append(combine(line.ravel(), WINDOW), np.zeros(REACH, np.uint64)).reshape(line.shape)[:, :WINDOW]
    before = REACH - np.arange(WINDOW)
    whole = (before <= (left >= 0).sum(axis=1)[:, None]) & (REACH - before <= (right >= 0).sum(axis=1)[:, None])
    row, at = np.nonzero(whole)
    return pd.DataFrame({"hash": hashes[row, at].view(np.int64), "doc_id": rows["doc_id"].to_numpy()[row],
                         "first_word": rows["word"].to_numpy()[row] - before[at]})


def window_matches(suffixes: DataFrame, stretches: DataFrame) -> DataFrame:
    """Spans of PASSAGE_WORDS that suffixes share with any other document and that stretches do not cover yet.

    Hashes are reduced to their smallest and largest doc_id within each batch
    and each task before they are dealt out, so a frequent passage costs little.
    Only windows outside the known stretches are looked up.
    """
    def reduced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield passage_windows(batch).groupby("hash", as_index=False).agg(low=("doc_id", "min"), high=("doc_id", "max"))

    def uncovered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = passage_windows(batch)
            known = dict(zip(batch["doc_id"], batch["known"]))
            fresh = np.ones(len(found), bool)
            for doc_id, at in found.groupby("doc_id").indices.items():
                if known[doc_id] is not None:
                    first, end = np.array([(x["first_word"], x["end_word"]) for x in known[doc_id]]).T
                    start = found["first_word"].to_numpy()[at]
                    stretch = np.searchsorted(first, start, "right") - 1
                    fresh[at] = (stretch < 0) | (start + PASSAGE_WORDS > end[stretch])
            yield found[fresh].drop_duplicates()

    shared = cut_lineage(suffixes.mapInPandas(reduced, "hash long, low long, high long")
                         .groupBy("hash").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low < high"))
    known = stretches.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first_word", "end_word"))).alias("known"))
    return (suffixes.join(known, "doc_id", "left").mapInPandas(uncovered, "hash long, doc_id long, first_word long")
            .join(shared, "hash")
            .selectExpr("doc_id", "first_word", f"first_word + {PASSAGE_WORDS} as end_word",
                        "if(low = doc_id, high, low) as also_in"))


def merged(spans: DataFrame) -> DataFrame:
    """Overlapping or touching spans of a document as one."""
    by_place = Window.partitionBy("doc_id").orderBy("first_word", "end_word")
    reached = F.max("end_word").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    return (spans.withColumn("fresh", F.coalesce((F.col("first_word") > reached).cast("int"), F.lit(1)))
            .withColumn("stretch", F.sum("fresh").over(by_place))
            .groupBy("doc_id", "stretch").agg(F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word"),
                                              F.min("also_in").alias("also_in")).drop("stretch"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, first_word, end_word, n_words, also_in for every stretch of a text that other documents share.

    A passage is a run of at least 50 words, A-Z as a-z and whatever white space
    lies between. Overlapping passages of a document are one stretch, from word
    first_word up to end_word (from 0, end excluded); also_in is the smallest
    doc_id met in another copy. Texts of fewer words, null texts and rows
    without a doc_id have none. Rows that repeat a doc_id count as one document.

    Each text keeps the suffixes at positions that only the words around them
    select, so copies keep the same ones. Those whose first words occur once
    are dropped, the others sorted; neighbours are compared to the right and to
    the left. Where first words occur more than twice, other suffixes may lie
    between two copies, so there all windows of 50 words are also compared by hash.
    """
    starts = cut_lineage(suffix_starts(docs).distinct())
    # stored before the join, so that a frequent key may be split there
    shared = cut_lineage(starts.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
                                                   (F.count("*") > 2).alias("frequent"))
                         .where("low < high").select("key", "frequent"))
    suffixes = cut_lineage(with_context(starts.join(shared, "key"), docs))
    stretches = cut_lineage(merged(sorted_matches(suffixes.drop("frequent")).distinct()))
    return (merged(stretches.unionByName(window_matches(suffixes.where("frequent"), stretches)))
            .select("doc_id", "first_word", "end_word", (F.col("end_word") - F.col("first_word")).alias("n_words"), "also_in"))


def repeated_passage_report(spark: SparkSession, root: str) -> DataFrame:
    """The stretches of all documents that other documents repeat."""
    return repeated_passages(read_table(spark, root, "documents").select("doc_id", "text"))

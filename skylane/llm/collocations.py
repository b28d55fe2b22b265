"""Collocations: phrases whose words keep company, counted with one word-level FM-index per shard of the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylane.llm.suffixes import suffix_order
from skylane.llm.text import mix, word_hashes
from skylane.session import cut_lineage, scratch_path
from skylane.tables import read_table

LONGEST = 4
LEAST_COUNT = 30
SCALE = 2_000_000
#: A phrase gives way to a longer one that has at least so many percent of its occurrences.
ABSORBED_PERCENT = 80
TOP = 2000
SHARD_BYTES = 6 << 20
GROUP_WORDS = 1 << 20
RANK_PARTS = 64

_END = b"\xff"  # no byte of UTF-8
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + _END * 10)
_SHARD = "lang string, shard long, n_words long, words array<binary>, bwt binary"


def word_bwt(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """The distinct words of texts, and the Burrows-Wheeler transform of their numbers, from 1; 0 ends a piece.

    Pieces end at punctuation, line breaks and the ends of texts. Every end
    counts as a symbol of its own that comes before all words, so no phrase
    crosses one and suffixes differ within a piece.
    """
    data = _END.join([*texts, b""]).translate(_PLAIN).replace(_END, b" " + _END + b" ")
    number, _ = pd.factorize(word_hashes([data], fold_case=False)[0])
    tokens = data.split()
    first = np.unique(number, return_index=True)[1]
    words = [tokens[i] for i in first.tolist()]
    end = words.index(_END)
    ends = number == end
    codes = number + ends.sum()
    codes[ends] = np.arange(ends.sum())
    order = suffix_order(codes)[0]
    number = np.where(ends, 0, number + (number < end))  # the words before the end mark move up by one
    del words[end]
    return words, number[order - 1].astype("<u4")


def phrase_intervals(bwt: np.ndarray, longest: int = LONGEST) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For phrases of 1, 2 ... words: the words of all distinct ones, a column each, and their counts.

    Rows of the index are suffixes in order; a phrase is an interval of rows.
    All intervals are extended to the left at once: a row that begins with word
    w leads to the row after w, so the rows of w whose following rows lie in one
    interval are the interval of w and that phrase. Every interval also lies
    within that of the phrase without its last word, its extension to the right.
    """
    after = np.argsort(bwt, kind="stable")
    first = bwt[after]
    new_word = np.append(True, first[1:] != first[:-1])[:len(first)]
    inside, interval, following = first > 0, np.zeros(len(bwt), np.int64), []
    for size in range(1, longest + 1):
        new = new_word.copy()
        if size > 1:
            inside = (first > 0) & inside[after]
            new[1:] |= np.diff(interval[after]) != 0
        interval = np.cumsum(new)
        rows = np.flatnonzero(new)
        counts = np.diff(rows, append=len(bwt))[inside[rows]]
        rows = rows[inside[rows]]
        following = []
        for _ in range(size):
            following.append(first[rows])
            rows = after[rows]
        yield np.stack(following, axis=1), counts


def phrase_hashes(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One hash per row of word numbers, the same in all shards; words has the hash of each word."""
    total = np.zeros(len(phrases), np.uint64)
    for column in phrases.T:
        total = mix(total * np.uint64(3) + words[column - 1])
    return total


def _of_words(words: pa.ListScalar) -> np.ndarray:
    return word_hashes([b" ".join(words.as_py())], fold_case=False)[0]


def index_shards(docs: DataFrame) -> DataFrame:
    """One row per shard: its language, number of words, distinct words and index; each task makes shards of about SHARD_BYTES."""
    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        sizes: dict[str, int] = {}
        shard = TaskContext.get().partitionId() << 32

        def finished(lang: str) -> pa.RecordBatch:
            nonlocal shard
            shard += 1
            words, bwt = word_bwt(waiting.pop(lang))
            del sizes[lang]
            return pa.RecordBatch.from_arrays(
                [pa.array([lang]), pa.array([shard]), pa.array([np.count_nonzero(bwt)]), pa.array([words], pa.list_(pa.binary())),
                 pa.array([bwt.tobytes()])], ["lang", "shard", "n_words", "words", "bwt"])

        for batch in batches:
            for lang, text in zip(batch.column("lang"), batch.column("text")):
                lang, text = lang.as_py(), text.as_py().encode()
                waiting.setdefault(lang, []).append(text)
                sizes[lang] = sizes.get(lang, 0) + len(text) + 1
                if sizes[lang] >= SHARD_BYTES:
                    yield finished(lang)
                elif sum(sizes.values()) >= 2 * SHARD_BYTES:
                    yield finished(max(sizes, key=sizes.get))
        while waiting:
            yield finished(next(iter(waiting)))

    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null").mapInArrow(indexed, _SHARD)


def _packed(hashes: np.ndarray) -> bytes:
    """Sorted hashes as differences, byte by byte: the high bytes are 0 and take no room once compressed."""
    return np.diff(hashes, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)


def shared_phrases(shards: DataFrame, groups: int, least: int) -> DataFrame:
    """lang, shard, hash, total of each phrase that all shards together have `least` times; one shard is named that has it.

    Shards send their counts in runs of hashes, one run per group, so the
    shuffle moves no text and no phrase has a group of its own, however frequent it is.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, shard, words, bwt in zip(*(batch.column(c) for c in ("lang", "shard", "words", "bwt"))):
                own = _of_words(words)
                found = [(phrase_hashes(phrases, own), counts) for phrases, counts in phrase_intervals(np.frombuffer(bwt.as_py(), "<u4"))]
                hashes, counts = (np.concatenate(x) for x in zip(*found))
                by = np.argsort(hashes)
                hashes, counts = hashes[by], counts[by].astype(np.uint32)
                group = ((hashes >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)
                edges = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(group))
                runs = list(zip(edges[:-1].tolist(), edges[1:].tolist()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang.as_py()] * len(runs), pa.string()), pa.array([shard.as_py()] * len(runs), pa.int64()),
                     pa.array(group[edges[:-1]]), pa.array([_packed(hashes[a:b]) for a, b in runs], pa.binary()),
                     pa.array([counts[a:b].view(np.uint8).reshape(-1, 4).T.tobytes() for a, b in runs], pa.binary())],
                    ["lang", "shard", "group", "hashes", "counts"])

    def summed(rows: pd.DataFrame) -> pd.DataFrame:
        # the shards in an order of the group's own, so that not one of them is named for most phrases
        rows = rows.sort_values("shard").sample(frac=1, random_state=int(rows["group"].iloc[0]) % (1 << 32))
        hashes = [_unpacked(x) for x in rows["hashes"]]
        counts = np.concatenate([np.frombuffer(x, np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel() for x in rows["counts"]])
        owner = np.repeat(rows["shard"].to_numpy(), [len(h) for h in hashes])
        hashes = np.concatenate(hashes)
        by = np.argsort(hashes, kind="stable")
        hashes, counts, owner = hashes[by], counts[by], owner[by]
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        totals = np.add.reduceat(counts, first, dtype=np.int64)
        first, totals = first[totals >= least], totals[totals >= least]
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "shard": owner[first], "hash": hashes[first].view(np.int64), "total": totals})

    return (shards.mapInArrow(counted, "lang string, shard long, group long, hashes binary, counts binary")
            .groupBy("lang", "group").applyInPandas(summed, "lang string, shard long, hash long, total long"))


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """lang, phrase, size, total of all phrases of up to LONGEST words with at least `least` occurrences; lang, n of all words.

    The words of a phrase are looked up in the shard named for it, which gets the list of its phrases only.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "phrase-index")
    index_shards(docs).write.option("compression", "zstd").parquet(path)
    shards = spark.read.parquet(path)
    sizes = shards.groupBy("lang").agg(F.sum("n_words").alias("n"))
    groups = (shards.agg(F.sum("n_words")).first()[0] or 0) // GROUP_WORDS + 1
    asked = (cut_lineage(shared_phrases(shards, groups, least)).groupBy("shard")
             .agg(F.collect_list(F.struct("hash", "total")).alias("asked")))

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, words, bwt, asked in zip(*(batch.column(c) for c in ("lang", "words", "bwt", "asked"))):
                wanted, totals = (asked.values.field(i).to_numpy() for i in (0, 1))
                by = np.argsort(wanted)
                wanted, totals, own = wanted[by], totals[by], _of_words(words)
                names = np.array(words.as_py(), object)
                for phrases, _ in phrase_intervals(np.frombuffer(bwt.as_py(), "<u4")):
                    hashes = phrase_hashes(phrases, own).view(np.int64)
                    at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
                    found = np.flatnonzero(wanted[at] == hashes)
                    text = pa.array([b" ".join(names[p - 1]) for p in phrases[found]], pa.binary()).cast(pa.string())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang.as_py()] * len(found), pa.string()), text,
                         pa.array(np.full(len(found), phrases.shape[1], np.int32)), pa.array(totals[at[found]])],
                        ["lang", "phrase", "size", "total"])

    phrases = shards.select("shard", "lang", "words", "bwt").join(asked, "shard").select("lang", "words", "bwt", "asked")
    return cut_lineage(phrases.mapInArrow(spelled, "lang string, phrase string, size int, total long")), sizes


def _words(first: Column | int, count: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, count), " ")


def scored(phrases: DataFrame) -> DataFrame:
    """lang, phrase, a, l, r, score of every phrase of two or more words that no longer one absorbs.

    A phrase cut in two parts scores SCALE * a / (l + r), rounded down, from the
    counts of the whole and its parts; its weakest cut counts, the first of
    equals. A longer phrase absorbs those in it if it has at least
    ABSORBED_PERCENT of their occurrences. As counts never rise with length, it
    is enough to look at phrases longer by one word.
    """
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    counts = phrases.select("lang", "phrase", "total")
    of = lambda part, count: counts.select("lang", F.col("phrase").alias(part), F.col("total").alias(count))
    longer = phrases.where("size > 2").select("lang", F.explode(F.array(
        _words(1, F.col("size") - 1), _words(2, F.col("size") - 1))).alias("phrase"), F.col("total").alias("longer"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    left = phrases.where("size > 1").join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * exact("longer") < ABSORBED_PERCENT * exact("total")))
    cuts = (left.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .select("lang", "phrase", F.col("total").alias("a"), "cut", _words(F.lit(1), F.col("cut")).alias("first"),
                    _words(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("rest"))
            .join(of("first", "l"), ["lang", "first"]).join(of("rest", "r"), ["lang", "rest"])
            .withColumn("score", F.expr(f"cast({SCALE} * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + r) as long)")))
    return (cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("weakest"))
            .select("lang", "phrase", "weakest.a", "weakest.l", "weakest.r", "weakest.score"))


def collocations(docs: DataFrame, top: int = TOP, least: int = LEAST_COUNT) -> DataFrame:
    """lang, rank, phrase, a, l, r, n, score: the `top` best phrases of two to four words of each language.

    Texts are read in lower case (A-Z) and cut into pieces at punctuation and
    line breaks; words are what spaces and tabs separate. Null languages count
    as `und`, null texts as empty. a is the phrase's count, l and r those of the
    parts at its weakest cut, n the language's number of words. Only phrases with
    at least `least` occurrences take part. Repeated rows count each time. An
    empty table gives an empty result.
    """
    phrases, sizes = frequent_phrases(docs, least)
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # ranked in parts first, so that no task gets all phrases of one language
    rows = scored(phrases).withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS)))
    for by in (["lang", "part"], ["lang"]):
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    return rows.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark: SparkSession, root: str) -> DataFrame:
    """The best collocations of each language of the documents."""
    return collocations(read_table(spark, root, "documents").select("lang", "text"))

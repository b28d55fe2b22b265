"""Token counts by byte-pair merging, without making any token ids."""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

from skylane.tables import read_table

CACHED_WORDS = 400_000
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}++|\p{N}|[^\p{White_Space}\p{L}\p{N}]++")


def byte_symbols() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, get the characters from code point 256 on.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


class MergeCounter(dict):
    """Tokens per word for a word-end BPE vocabulary in the `tokenizers` JSON format; a cache of counts."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(spec["model"]["merges"])}
        self.word_end = spec["model"]["end_of_word_suffix"] or ""
        self.symbols = byte_symbols()
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        count = self[word] = self.merged_length(word)
        return count

    def merged_length(self, word: str) -> int:
        """Initial symbols minus merges.

        The symbols form a linked list. A heap holds the adjacent pairs that
        have a rank, lowest rank and then leftmost first; a pair popped after
        one of its symbols has changed is passed over. A word of n bytes takes
        O(n log n) steps, also when it is a whole text without a space.
        """
        ranks = self.ranks
        part = [self.symbols[b] for b in word.encode()]
        part[-1] += self.word_end
        count = len(part)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        heap = [(rank, i) for i in range(count - 1) if (rank := ranks.get((part[i], part[i + 1]))) is not None]
        heapify(heap)
        end = count
        while heap:
            rank, i = heappop(heap)
            j = after[i]
            if j >= end or part[i] is None or ranks.get((part[i], part[j])) != rank:
                continue
            part[i] += part[j]
            part[j] = None
            after[i] = k = after[j]
            count -= 1
            if k < end:
                before[k] = i
                if (rank := ranks.get((part[i], part[k]))) is not None:
                    heappush(heap, (rank, i))
            if (h := before[i]) >= 0 and (rank := ranks.get((part[h], part[i]))) is not None:
                heappush(heap, (rank, h))
        return count

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; each special string inside it is one token."""
        if not text:
            return 0
        pieces = self.special.split(text) if self.special else [text]
        return len(pieces) - 1 + sum(sum(map(self.__getitem__, WORDS.findall(folded(p)))) for p in pieces)


def folded(text: str) -> str:
    """Composed and lower-cased character by character, so that a final sigma gets no form of its own."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


@lru_cache(maxsize=2)
def merge_counter(path: str) -> MergeCounter:
    """One counter for each Python worker and vocabulary."""
    return MergeCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """Per row: doc_id, n_bytes (UTF-8), n_tokens, over_limit (n_tokens > limit).

    vocabulary is the path of a word-end BPE file that every Python process can
    read. A null text counts as empty, with no bytes and no tokens. Each row is
    counted by itself, so repeated rows repeat their counts and nothing is shuffled.
    """
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = merge_counter(vocabulary)
        for batch in batches:
            tokens = pd.Series([counter.count(t) for t in batch["text"]], dtype="int64")
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": [len((t or "").encode()) for t in batch["text"]],
                                "n_tokens": tokens, "over_limit": tokens > limit})

    return docs.select("doc_id", "text").mapInPandas(
        counted, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents; `tokenizers` is the vocabularies' folder, TOKENIZER_DIR unless given."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, root, "documents"), os.path.join(folder, "word_bpe_49k.json"))

"""Runs of repeated words against every period tried in turn."""

from __future__ import annotations

import random

from skylane.llm.periodic_runs import periodic_runs


def brute_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period), found by comparing the words with themselves at every distance."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(24, 3 * period):
                found.setdefault((start, i + period - start), period)
            i += 1
    return sorted(((*place, period) for place, period in found.items()), key=lambda run: (run[0], run[2]))


def repetitive_text(draw: random.Random) -> str:
    """Made-up words in which short patterns repeat, some of them cut off."""
    words: list[str] = []
    while len(words) < draw.randint(0, 150):
        words += draw.choices("abC", k=draw.randint(1, 9)) * draw.randint(1, 12)
        words = words[:len(words) - draw.randint(0, 2)]
    return " ".join(words)


def test_runs_and_collapsed_text_equal_brute_force(spark):
    draw = random.Random(2)
    odd = [None, "", " \t\n", "a", "a " * 23, "a\t" * 24, "x" * 100_000, "a b c " * 5000, "a A " * 40]
    texts = odd + [repetitive_text(draw) for _ in range(300)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "b " * 30, None), (5, texts[5], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    found = periodic_runs(docs).collect()
    assert len(found) == len(rows)
    texts = dict(enumerate(texts)) | {None: "b " * 30}
    for row in found:
        words = [w.decode() for w in (texts[row.doc_id] or "").encode().split()]
        want = brute_runs(words)
        assert [tuple(run) for run in row.runs] == want
        repeats = {i for start, length, period in want for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeats)
    assert periodic_runs(docs.where("false")).count() == 0

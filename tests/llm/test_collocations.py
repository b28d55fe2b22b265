"""Phrase counts and collocations against counting in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from skylane.llm import collocations


def brute_collocations(rows: list[tuple[str | None, str | None]], top: int, least: int) -> set[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    found = set()
    for lang, own in counts.items():
        n = sum(c for phrase, c in own.items() if len(phrase) == 1)
        candidates = {p: c for p, c in own.items() if len(p) > 1 and c >= least}
        absorbed = {p[i:j] for p, c in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                    if j - i < len(p) and 100 * c >= 80 * own[p[i:j]]}
        rows_ = []
        for p, a in candidates.items():
            if p not in absorbed:
                score, k = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
                rows_.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        found |= {(lang, i, p.decode(), -a, l, r, n, -score) for i, (score, a, p, l, r) in enumerate(sorted(rows_)[:top], 1)}
    return found


def test_collocations_equal_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SHARD_BYTES", 3000)  # several shards in each task
    monkeypatch.setattr(collocations, "GROUP_WORDS", 5000)
    draw = random.Random(9)
    words = ["New", "york", "of", "the", "été", "x y", "\x1f", "city", "a", "b", "ß"]
    rows: list[tuple[str | None, str | None]] = [("en", None), (None, ""), ("de", " .,\n "), ("fr", "w" * 20_000)]
    for _ in range(400):
        text = draw.choices(words, k=draw.randint(0, 40))
        text += ["In", "new", "york", "City"] * draw.randint(0, 2)
        rows.append((draw.choice(["en", "en", "en", "fr", None]),
                     "".join(w + draw.choice([" ", "  ", "\t", " ", ", ", ".\r\n", "!"]) for w in text)))
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    found = {tuple(r) for r in collocations.collocations(docs, top=25, least=12).collect()}
    assert found == brute_collocations(rows, 25, 12)
    assert collocations.collocations(docs.where("false")).count() == 0

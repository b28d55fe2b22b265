"""Known forms of secrets against Python's patterns, and random strings among ordinary ones. All secrets are made up."""

from __future__ import annotations

import random
import re
import string

from skylane.llm.secrets import find_secrets

FORMS = (("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
         ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24))
WORDS = ("the quick brown fox jumps over lazy dogs while seven wizards quietly mix potions in their "
         "international communication responsibilities").split()


def known(text: str) -> list[tuple[int, int, str]]:
    found = [(m.start(), order, m.end(), kind) for order, (kind, pattern, group, least) in enumerate(FORMS)
             for m in re.finditer(pattern, text, re.ASCII) if len(m.group(group)) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_known_forms_equal_the_patterns(spark):
    draw = random.Random(6)
    parts = ["password", "PassWd", "apikey", "api_key", "token", '"', "'", " ", "  ", ":", "=", "é", "😀", "\n", "\x01",
             "abc", "abcdef", "x.y=z/1", "AKIA", "AKIA" + "Q7" * 8, "0f" * 12, "0123456789abcdef01234567", "F", "-"]
    texts = [None, "", "\x01" * 5, "ab" * 50_000, "token=ab token: abcdefg", "password=token: abcdefgh"]
    texts += ["".join(draw.choices(parts, k=draw.randint(1, 25))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "0f" * 12, 2)],
                                 "doc_id long, text string, spans int")
    found = find_secrets(docs).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        text = "0f" * 12 if row.doc_id is None else texts[row.doc_id] or ""
        assert [tuple(s) for s in row.spans if s.kind != "random"] == known(text), repr(text)
    assert find_secrets(docs.where("false")).count() == 0


def test_random_strings_are_told_from_ordinary_ones(spark):
    draw = random.Random(4)
    texts, places = [], {}
    for i in range(1000):
        words = draw.choices(WORDS, k=20) + ["/".join(draw.choices(WORDS, k=4)), "_".join(draw.choices(WORDS, k=5))]
        if i % 10 == 0:
            key = "".join(draw.choices(string.ascii_letters + string.digits, k=48))
            places[i] = (len(" ".join(words)) + 1, len(" ".join(words)) + 49)
            words.append(key)
        if i % 10 == 1:
            words.append(string.ascii_lowercase + string.digits)
        texts.append((i, " ".join(words)))
    rows = find_secrets(spark.createDataFrame(texts, "doc_id long, text string")).where("size(spans) > 0").collect()
    found = {r.doc_id: (r.spans[0].start, r.spans[0].end) for r in rows if r.spans[0].kind == "random"}
    right = sum(places.get(i) == place for i, place in found.items())
    assert right >= 0.9 * len(places) and len(found) - right <= 0.05 * len(found)

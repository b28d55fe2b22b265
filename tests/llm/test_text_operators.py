"""Text operators on small made-up rows, against brute force or the tokenizer library."""

from __future__ import annotations

import os
import random
from itertools import combinations

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from skylane.llm import (exact_dedup, hamming_search, near_dedup, packing, quality, repeated_passages, source_mixing,
                         text, token_count, toxicity, url_filter)

DOCS = "doc_id long, text string, lang string, source string, kept string"
#: Made up for the tests: nulls, no words, odd white space, repeats, special strings, one very long word.
ODD_TEXTS = [None, "", " \t\n", "a", "A  b\tc", "a b c", "ΑΣ ß İ 12 don't!!", "<|endoftext|> x", "x" * 5000,
             "one two three four five six", "one two  three four five six"]


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=draw.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i % 3 else "s1", "clash") for i, t in enumerate(ODD_TEXTS)]
    base = words(1, 120)
    for i in range(12):  # near copies of one text, each with its own changed word
        rows.append((100 + i, " ".join(base[:5 * i] + ["changed"] + base[5 * i + 1:]), None, "s2", None))
    passage = words(2, 60)  # a passage that two otherwise different texts share
    rows += [(200 + i, " ".join(words(10 + i, 70) + passage + words(20 + i, 40)), "en", "s2", None) for i in range(2)]
    rows.append((300, " ".join(words(30, 200)), "en", "", None))
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def texts_of(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_duplicate_report_equals_its_sql(spark, root):
    documents = f"{root}/documents.parquet"
    want = duckdb.sql(exact_dedup.EXACT_DUPLICATES_SQL.replace("FROM documents", f"FROM '{documents}'")).fetchall()
    assert sorted(map(tuple, exact_dedup.exact_duplicate_report(spark, root).collect())) == sorted(want)


def test_duplicate_report_keeps_rows_that_repeat_an_id_apart(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "b"), (3, None), (4, "")], "doc_id long, text string")
    found = exact_dedup.duplicate_report(rows).drop("text_sha256").collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2, True)] * 3 + [(2, 1, 2, False), (3, 3, 2, True), (4, 3, 2, False)]


def test_shared_passages_share_anchors_whatever_surrounds_them():
    draw, size = np.random.default_rng(4), repeated_passages.WINDOW
    for _ in range(3000):  # few different hashes in long repetitions, as texts of repeated words give
        texts = [np.repeat(draw.integers(0, 5, 12), draw.integers(1, 40, 12)) for _ in range(3)]
        passage = texts[0][:size]
        kept = []
        for other in texts[1:]:
            cut = draw.integers(0, len(other))
            at = repeated_passages.selected(np.concatenate([other[:cut], passage, other[cut:]])) - cut
            kept.append({int(i) for i in at if 0 <= i < size})
        assert kept[0] and kept[1]
        assert kept[0] & kept[1] or len(set(passage.tolist())) == 1


def test_exact_duplicates_keep_the_smallest_id(docs, empty):
    found = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert found == {0: (0, 2), 1: (0, 2), 9: (9, 2), 10: (9, 2)}
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns and left.count() == docs.count() - 2
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_near_duplicates_equal_brute_force(docs, empty):
    def shingles(text):
        w = text.encode().lower().split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {i: shingles(t) for i, t in texts_of(docs).items()}
    component = {i: i for i in sets}
    for a, b in sorted(combinations(sorted(sets), 2)):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    found = near_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == component
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}
    assert near_dedup.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("count", range(17))
def test_texts_of_few_words_have_as_many_shingles_as_fit(count):
    for width in (5, 15):
        assert len(text.combine(np.arange(count, dtype=np.uint64), width)) == max(0, count - width + 1)
    assert [len(s) for s in text.shingle_sets([" ".join("abcdefghijklmnopq"[:count])])] == [max(count - 4, min(count, 1))]


def test_tables_of_one_short_text(spark):
    row = lambda text: spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert [tuple(r) for r in near_dedup.near_duplicates(row("a b c")).collect()] == [(1, 1, 1)]
    assert repeated_passages.repeated_passages(row("a b c d e f g h i j")).count() == 0


def test_register_agreement_estimates_similarity():
    draw = np.random.default_rng(5)
    shared, a, b = (draw.integers(0, 1 << 63, n, dtype=np.uint64) for n in (600, 200, 200))
    rows = near_dedup.registers([np.concatenate([shared, a]), np.concatenate([shared, b]), a[:1], a[:1], a[:0]])
    assert abs(near_dedup.estimated_similarity(rows[:1], rows[1:2])[0] - 0.6) < 0.12
    assert (rows[2] == rows[3]).all() and not rows[4].any()


def test_repeated_passages_cover_the_shared_words(docs, empty):
    found = {r.doc_id: r for r in repeated_passages.repeated_passages(docs).collect() if r.doc_id >= 200}
    assert set(found) == {200, 201}
    assert all((r.first_word, r.end_word) == (70, 130) for r in found.values())
    assert repeated_passages.repeated_passages(empty).count() == 0


def test_passages_that_end_in_a_frequent_phrase_are_found(spark):
    many = words(50, 30000)
    hashes = repeated_passages.combine(repeated_passages.word_hashes([" ".join(many).encode()])[0], 15).view(np.int64)
    phrase = many[hashes.argmin():][:15]  # of so small a hash that every text selects it
    passage = words(51, 35) + phrase
    texts = [(passage if i in (0, 40) else words(300 + i, 35) + phrase) + words(500 + i, 40)
             for i in range(80)]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {(r.doc_id, r.first_word, r.end_word, r.also_in) for r in repeated_passages.repeated_passages(rows).collect()}
    assert found == {(0, 0, 50, 40), (40, 0, 50, 0)}


def test_token_counts_and_ids_equal_the_library(docs):
    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    texts = texts_of(docs)
    counts = token_count.count_tokens(docs, f"{folder}/word_bpe_49k.json", limit=10).collect()
    for r in counts:
        n = len(library.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), n, n > 10)
    library = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    encoding = packing.byte_level_encoding(f"{folder}/byte_bpe_50k.json")
    for text in texts.values():
        assert packing.token_ids(encoding, text).tolist() == library.encode(text, add_special_tokens=False).ids + [0]


def test_packing_is_gapless_and_complete(docs, empty):
    pieces = packing.pack_documents(docs).toPandas()
    assert pieces["doc_id"].nunique() == docs.count()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        ends = sequence["length"].cumsum()
        assert ends.iloc[-1] <= 2048 and (sequence["offset"] == ends - sequence["length"]).all()
    assert packing.pack_documents(empty).count() == 0


def test_packed_ids_are_those_of_the_whole_texts(spark):
    texts = {1: " ".join(words(40, 3000)), 2: "a short one", 3: None}
    rows = spark.createDataFrame([*texts.items(), (1, texts[1])], "doc_id long, text string")  # 1 comes twice
    encoding = packing.byte_level_encoding(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    pieces = packing.pack_documents(rows).toPandas().sort_values(["doc_id", "piece"])
    assert not pieces.duplicated(["sequence_id", "offset"]).any()
    assert (pieces["ids"].map(len) == pieces["length"]).all()
    for doc_id, text in texts.items():
        own = pieces[pieces["doc_id"] == doc_id]
        once = own.drop_duplicates("piece")
        assert len(own) == len(once) * (2 if doc_id == 1 else 1)
        assert np.concatenate(once["ids"].tolist()).tolist() == packing.token_ids(encoding, text).tolist()


def test_local_search_never_adds_bins():
    draw = random.Random(3)
    lengths = [draw.randint(200, 1100) for _ in range(500)]
    start = packing.best_fit(lengths, 2048)
    better = packing.improve([list(b) for b in start], lengths, 2048)
    assert len(better) <= len(start)
    assert sorted(i for b in better for i in b) == list(range(500))
    assert all(sum(lengths[i] for i in b) <= 2048 for b in better)


def test_source_targets_equal_repeated_sharing(spark):
    sizes = {"a": 10, "b": 1000, "c": 5, "d": 4000, None: 700}
    totals = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    weight = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    target, free = {}, set(sizes)
    while free:  # share by weight, fix those above their limit, share the rest again
        level = (sum(sizes.values()) - sum(target.values())) / sum(weight[s] for s in free)
        above = {s for s in free if level * weight[s] > 3 * sizes[s]}
        target |= {s: 3 * sizes[s] if s in above else level * weight[s] for s in (above or free)}
        free -= above or free
    found = {r.source: r.target for r in source_mixing.source_targets(totals).collect()}
    assert found == pytest.approx(target)


def test_mixing_repeats_whole_rows(docs, empty):
    mixed = source_mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert max(r["count"] for r in mixed.groupBy("doc_id").count().collect()) <= 3
    assert source_mixing.mix_sources(empty).count() == 0


def test_url_rules_and_models(spark):
    urls = [None, "no scheme", "HTTP://A.Example.NET/en/x?q", "http://b.net", "http://b.net/", "http://x.org/fr/1",
            "http://example.com/de/2#t", "http://notexample.com/de/", "http://x.org/en/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert [found[i].rule for i in range(9)] == [
        None, None, "example.net/en/", None, "net/", "org/fr/", "example.com/de/", None, None]
    assert (found[2].host, found[2].path, found[0].host) == ("a.example.net", "/en/x", "")
    assert {r.verdict for r in found.values()} <= {"allow", "block"}


def test_url_models_see_what_follows_the_path(spark):
    # made up: allowed URLs carry one kind of query, blocked ones another; the last two differ only there
    urls = [f"http://example.net/{part}/{i}?{query}={i}" for part, query in (("en", "page"), ("de", "buy!now")) for i in range(60)]
    urls += ["http://example.org/1?page=7", "http://example.org/1?buy!now=7"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages).where("page_id >= 120").collect()}
    assert found[120].path == found[121].path and found[120].score > found[121].score


def test_url_rules_equal_their_sql(spark, root):
    pages = f"{root}/pages.parquet"
    want = duckdb.sql(url_filter.URL_RULES_SQL.replace("FROM pages", f"FROM '{pages}'")).fetchall()
    found = url_filter.judge_urls(spark.read.parquet(pages)).where("rule is not null").select(
        "page_id", "host", "path", "rule", "verdict").collect()
    assert sorted(map(tuple, found)) == sorted(want) != []


def test_nearest_codes_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(300, 32))
    vectors[50:60] = vectors[0]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(999, None)],
                                 "vec_id long, embedding array<double>")
    codes = hamming_search.sign_codes(rows)
    found = hamming_search.nearest_codes(codes, codes.where("id % 20 = 0"), k=5).orderBy("query_id", "rank").toPandas()
    for query, best in found.groupby("query_id"):
        distance = ((vectors[query] > 0) != (vectors > 0)).sum(axis=1)
        assert best["id"].tolist() == np.lexsort((np.arange(300), distance))[:5].tolist()


def test_search_tasks_hold_bounded_queries_and_miss_no_pair(spark, monkeypatch):
    for name, size in (("BLOCK_ROWS", 40), ("QUERY_ROWS", 5), ("BUNDLE_PARTS", 2)):
        monkeypatch.setattr(hamming_search, name, size)
    draw = np.random.default_rng(8)
    codes = {i: draw.integers(0, 256, 4, dtype=np.uint8) for i in range(100)}
    base = spark.createDataFrame([(i, c.tobytes()) for i, c in codes.items()], "id long, code binary")
    queries = base.where("id < 50")
    asked = hamming_search.dealt(base, queries)[1].groupBy("block", "bundle").count().collect()
    assert len(asked) > 3 and max(r["count"] for r in asked) <= 2
    found = {(r.query_id, r["rank"]): r.id for r in hamming_search.nearest_codes(base, queries, 3).collect()}
    distance = {(q, i): int(np.bitwise_count(codes[q] ^ codes[i]).sum()) for q in range(50) for i in codes}
    assert found == {(q, n + 1): i for q in range(50)
                     for n, i in enumerate(sorted(codes, key=lambda i: (distance[q, i], i))[:3])}


def test_labels_join_the_small_quality_features_and_not_the_texts(spark):
    docs = spark.createDataFrame([(1, "en", "s", "a b"), (2, None, None, None)], "doc_id long, lang string, source string, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    views = quality.labelled_views(docs, labels)
    assert {(r.doc_id, r.quality, len(r.content), len(r.page)) for r in views.collect()} == {(1, 1, 13, 68), (2, None, 13, 68)}
    plan = views._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("MapInPandas")


def test_classifiers_tell_made_up_classes_apart(spark):
    rows = []
    for i in range(600):  # made up: toxic texts hold an insult, bad ones repeat one word
        text = words(i, 40)
        toxic, good = int(i % 3 == 0), int(i % 4 != 0)
        text = (text if good else [text[0]] * 40) + ["you", "blockhead"] * toxic
        rows.append((i, " ".join(text), "en", "s", toxic, good))
    rows.append((600, None, None, None, None, None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, toxic int, quality int")
    labels = docs.select("doc_id", "toxic", "quality")
    scored = toxicity.fit_toxicity(docs, labels).score(docs).join(labels, "doc_id").where(toxicity.held_out())
    assert scored.where("toxic is not null and (score >= 0.5) <> (toxic = 1)").count() <= 3
    scored = quality.fit_quality(docs, labels).score(docs).join(labels, "doc_id")
    assert scored.count() == 601
    assert scored.where("quality is not null and (score >= 0.5) <> (quality = 1)").count() <= 12

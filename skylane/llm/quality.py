"""Document quality by co-training: one classifier sees the text, the other what is known about the page."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylane.session import cut_lineage
from skylane.tables import read_table

#: Most labelled documents that the classifiers are fitted on.
TRAINING_DOCUMENTS = 20_000
ROUNDS = 3
CONFIDENT = 0.95
SITE_SLOTS = 64

_LETTERS = re.compile(r"[^\W\d_]+")
_SIGNS = re.compile(r"[^\w\s]")
_SIGN_RUNS = re.compile(r"[^\w\s]{2,}")
_CAPITALS = re.compile(r"\b[^\W\d_a-zß-öø-ÿ]{2,}\b")


def text_view(text: str | None) -> list[float]:
    """Content features: variety and repetition of words and lines, signs, capitals, digits, word and sentence length."""
    words = text.split() if text else []
    if not words:
        return [0.0] * 13
    n, counts, lines = len(words), Counter(words), [x for x in text.split("\n") if x]
    letters = _LETTERS.findall(text)
    return [np.log1p(n), len(counts) / n ** 0.8, counts.most_common(1)[0][1] / n,
            sum(a == b for a, b in zip(words, words[1:])) / n, len(_SIGNS.findall(text)) / n,
            len(_SIGN_RUNS.findall(text)) / n, text.count("|") / n, len(_CAPITALS.findall(text)) / n,
            sum(map(str.isdigit, text)) / len(text), sum(map(len, letters)) / max(1, len(letters)),
            (text.count(".") + text.count("!") + text.count("?")) / n, 1 - len(set(lines)) / max(1, len(lines)), 1.0]


def page_view(lang: str | None, source: str | None, text: str | None) -> list[float]:
    """Page features: size, lines and their length, and the language and source, each in a slot chosen by its hash."""
    size, lines = len(text or ""), (text or "").count("\n") + 1
    slots = [0.0] * SITE_SLOTS
    for kind, value in (("lang", lang), ("source", source)):
        slots[zlib.crc32(f"{kind}={value}".encode()) % SITE_SLOTS] += 1.0
    return [np.log1p(size), np.log1p(size) ** 2, np.log(lines), np.log1p(size / lines), *slots]


def with_views(docs: DataFrame) -> DataFrame:
    """doc_id and both views as vectors."""
    def viewed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["doc_id"]].assign(
                content=[text_view(t) for t in batch["text"]],
                page=[page_view(*row) for row in zip(batch["lang"], batch["source"], batch["text"])])

    views = docs.select("doc_id", "lang", "source", "text").mapInPandas(
        viewed, "doc_id long, content array<double>, page array<double>")
    return views.select("doc_id", array_to_vector("content").alias("content"), array_to_vector("page").alias("page"))


def labelled_views(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Both views of every document, its quality or null, and fold: 1 for the fifth of the labelled ones that calibrates.

    The views meet the labels, not the texts, which are far larger.
    """
    fold = F.when(F.col("quality").isNotNull() & (F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0), 1).otherwise(0)
    return with_views(docs).join(labels.select("doc_id", F.col("quality").cast("int").alias("quality")), "doc_id", "left").select(
        "doc_id", "quality", fold.alias("fold"), "content", "page")


class QualityModel:
    """Two classifiers that taught each other, and the weights that combine them."""

    def __init__(self, docs: DataFrame, labels: DataFrame, rounds: int = ROUNDS):
        """docs has doc_id, lang, source and text; labels has a doc_id once at most, and quality: 0 or 1.

        Documents without a label only get pseudo-labels.

        In each round both views are fitted and score all unlabelled documents.
        Where one is confident, the other learns from its verdict in the next
        round. Only the views are stored; pseudo-labels follow from the last models. A fifth of the labelled documents is left out of this; it
        calibrates the combination. Labels of one kind only give a constant score.
        """
        rows = cut_lineage(labelled_views(docs, labels))
        training, calibration = rows.where("fold = 0"), rows.where("fold = 1")
        sizes = dict(rows.where("quality is not null").groupBy("quality").count().collect())
        self.base = sizes.get(1, 0) / max(1, sum(sizes.values()))
        self.views: dict[str, LogisticRegressionModel] = {}
        self.combined = None
        if not _both_kinds(training) or not _both_kinds(calibration):
            return
        taught = training.withColumns({"content_label": F.col("quality"), "page_label": F.col("quality")})
        for _ in range(rounds):
            self.views = {view: _fit(taught.where(F.col(f"{view}_label").isNotNull()), view, f"{view}_label")
                          for view in ("content", "page")}
            taught = self._view_scores(training).withColumns({
                "content_label": F.coalesce("quality", _confident(F.col("page_score"))),
                "page_label": F.coalesce("quality", _confident(F.col("content_score")))})
        self.combined = _fit(self._both_scores(calibration), "both", "quality")

    def _view_scores(self, rows: DataFrame) -> DataFrame:
        for view, model in self.views.items():
            rows = model.transform(rows).withColumn(f"{view}_score", vector_to_array("probability")[1]).drop(
                "rawPrediction", "probability", "prediction")
        return rows

    def _both_scores(self, rows: DataFrame) -> DataFrame:
        clipped = lambda c: F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), F.col(c)))
        odds = lambda c: F.log(clipped(c) / (1 - clipped(c)))
        return self._view_scores(rows).withColumn("both", array_to_vector(F.array(odds("content_score"), odds("page_score"))))

    def score(self, docs: DataFrame) -> DataFrame:
        """doc_id, content_score, page_score and score for every row; each from 0 to 1, higher for better documents."""
        if self.combined is None:
            same = F.lit(self.base)
            return docs.select("doc_id", same.alias("content_score"), same.alias("page_score"), same.alias("score"))
        return self.combined.transform(self._both_scores(with_views(docs))).select(
            "doc_id", "content_score", "page_score", vector_to_array("probability")[1].alias("score"))


def _both_kinds(rows: DataFrame) -> bool:
    return rows.where("quality is not null").select("quality").distinct().count() == 2


def _fit(rows: DataFrame, features: str, label: str) -> LogisticRegressionModel:
    return LogisticRegression(featuresCol=features, labelCol=label, maxIter=50, regParam=1e-4).fit(rows)


def _confident(score: Column) -> Column:
    return F.when(score >= CONFIDENT, 1).when(score <= 1 - CONFIDENT, 0)


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """A model from all documents, of which TRAINING_DOCUMENTS labelled ones at most, chosen by a hash of their id, keep their label.

    The others take part like documents without one. An empty table gives a model whose scores are 0.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").dropDuplicates(["doc_id"])
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000))
                         < 1_000_000 * min(1.0, TRAINING_DOCUMENTS / max(1, known.count())))
    return QualityModel(docs.where("doc_id is not null"), chosen)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality scores, and whether it is kept (score of at least 0.5).

    Null and empty texts are scored like any other; their content features are all 0.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "lang", "source", "text")
    scores = fit_quality(docs, read_table(spark, root, "labels")).score(docs)
    return scores.withColumn("kept", F.col("score") >= 0.5)

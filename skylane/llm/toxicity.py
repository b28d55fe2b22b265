"""Toxicity scores: boosted trees over dense text features, calibrated by isotonic regression."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylane.session import cut_lineage
from skylane.tables import read_table

#: Most labelled documents that a model is fitted on; more are sampled by a hash of their id.
TRAINING_DOCUMENTS = 30_000
LEXICON_SIZE = 3000
LEAST_SUPPORT = 3
STEM_LETTERS = 5
NEAR_WORDS = 5
SEED = 7

WORD = re.compile(r"[^\W\d_]+")
#: Letters with digits or signs between them, as in id1ot or st*pid.
OBFUSCATED = re.compile(r"[^\W\d_]+[0-9@$*!#]+[^\W\d_]+")
SHOUTED = re.compile(r"[!?]")
MARK = re.compile(r"[^\w\s]")
CAPITAL = re.compile(r"\b[^\W\d_a-zß-öø-ÿ]{2,}\b")
#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine ihr euch euer sie tu te toi ton ta tes vous votre vos "
    "tú ti tuyo usted ustedes vosotros vuestro".split())
FEATURES = ("hits", "density", "weight", "weight_density", "distinct", "strongest", "near_second_person", "stem_density",
            "stem_weight", "second_person", "capitals", "shouts", "marks", "obfuscated", "words")


def text_features(text: str | None, words_of: dict[str, float], stems_of: dict[str, float]) -> list[float]:
    """The values named in FEATURES; all 0 for a null text or one without words.

    words_of and stems_of weigh whole words and beginnings of words by how much
    likelier they are in toxic documents.
    """
    words = WORD.findall(text.lower()) if text else []
    if not words:
        return [0.0] * len(FEATURES)
    n = len(words)
    found = [i for i, w in enumerate(words) if w in words_of]
    weights = [words_of[words[i]] for i in found]
    stems = [stems_of[s] for w in words if (s := w[:STEM_LETTERS]) in stems_of]
    near = sum(1 for i in found if not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR_WORDS):i + NEAR_WORDS + 1]))
    share = lambda pattern: len(pattern.findall(text)) / n
    return [len(found), len(found) / n, sum(weights), sum(weights) / n, len({words[i] for i in found}),
            max(weights, default=0.0), near / n, len(stems) / n, sum(stems), sum(w in SECOND_PERSON for w in words) / n,
            share(CAPITAL), share(SHOUTED), share(MARK), share(OBFUSCATED), float(np.log1p(n))]


def learn_lexicon(labelled: DataFrame) -> tuple[dict[str, float], dict[str, float]]:
    """Log odds of the words, and of the word beginnings, that mark toxic documents.

    labelled has text and toxic. A term needs LEAST_SUPPORT toxic documents and to be
    at least e times likelier there; the LEXICON_SIZE strongest of each kind are kept.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}]+)"), 1))
    docs = labelled.where("text is not null").select("toxic", words.alias("words"))
    sizes = dict(docs.groupBy("toxic").count().collect())
    if not sizes.get(0) or not sizes.get(1):
        return {}, {}
    lexicons = []
    for terms in (F.col("words"), F.array_distinct(F.transform("words", lambda w: F.substring(w, 1, STEM_LETTERS)))):
        counts = (docs.select("toxic", F.explode(terms).alias("term")).groupBy("term")
                  .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")))
        odds = F.log((F.col("bad") + 0.5) / (sizes[1] + 1)) - F.log((F.col("good") + 0.5) / (sizes[0] + 1))
        strongest = (counts.where(F.col("bad") >= LEAST_SUPPORT).withColumn("odds", odds).where("odds >= 1")
                     .orderBy(F.desc(F.col("odds") * F.sqrt("bad")), "term").limit(LEXICON_SIZE))
        lexicons.append({row["term"]: row["odds"] for row in strongest.select("term", "odds").collect()})
    return lexicons[0], lexicons[1]


class ToxicityModel:
    """Lexicon, boosted trees and calibration fitted on labelled documents."""

    def __init__(self, labelled: DataFrame):
        """labelled has doc_id, text and toxic (0 or 1); rows with a null in doc_id or toxic are left out.

        Half of the documents teach the lexicon, three tenths the trees and the
        rest the calibration, so no step sees the overconfidence of the one before.
        Labels of one kind only give a constant score.
        """
        labelled = labelled.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
        part = F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(10))
        labelled = labelled.withColumn("part", part)
        self.lexicon = learn_lexicon(labelled.where("part < 5"))
        rows = cut_lineage(self._features(labelled.where("part >= 5"), "doc_id long, toxic int, part long"))
        base = dict(rows.groupBy("toxic").count().collect())
        self.base = base.get(1, 0) / max(1, sum(base.values()))
        self.trees = self.calibration = None
        if len(dict(rows.where("part < 8").groupBy("toxic").count().collect())) == 2:
            vectors = rows.withColumn("vector", array_to_vector("features")).coalesce(4).sortWithinPartitions("doc_id")
            self.trees = GBTClassifier(featuresCol="vector", labelCol="toxic", maxIter=20, maxDepth=4, maxBins=32,
                                       stepSize=0.2, seed=SEED).fit(vectors.where("part < 8"))
            raw = self._raw(vectors.where("part >= 8"))
            if not raw.isEmpty():
                self.calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="calibrated").fit(raw)

    def _features(self, docs: DataFrame, kept: str) -> DataFrame:
        """The named columns of docs and `features`."""
        words_of, stems_of = self.lexicon
        names = [column.split()[0] for column in kept.split(", ")]

        def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch[names].assign(features=[text_features(t, words_of, stems_of) for t in batch["text"]])

        return docs.select(*names, "text").mapInPandas(measured, f"{kept}, features array<double>")

    def _raw(self, vectors: DataFrame) -> DataFrame:
        return self.trees.transform(vectors).withColumn("raw", vector_to_array("probability")[1])

    def score(self, docs: DataFrame) -> DataFrame:
        """doc_id and score (0 to 1) for every row; the share of toxic documents at that level of the trees' output.

        One part in a thousand comes from the trees' own output, which keeps
        documents of one calibrated level in order.
        """
        if self.trees is None:
            return docs.select("doc_id", F.lit(self.base).alias("score"))
        raw = self._raw(self._features(docs, "doc_id long").withColumn("vector", array_to_vector("features")))
        if self.calibration is None:
            return raw.select("doc_id", F.col("raw").alias("score"))
        score = 0.999 * F.col("calibrated") + 0.001 * F.col("raw")
        return self.calibration.transform(raw).select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), score)).alias("score"))


def held_out() -> Column:
    """Whether a document is kept from every fit: one in five, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from the labelled documents that aren't held out, TRAINING_DOCUMENTS of them at most."""
    known = labels.where("toxic is not null").where(~held_out()).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    share = min(1.0, TRAINING_DOCUMENTS / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    return ToxicityModel(cut_lineage(docs.select("doc_id", "text").join(chosen, "doc_id")))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents with a score below 0.5, columns as they are; rows without a doc_id stay."""
    toxic = fit_toxicity(docs, labels).score(docs).where("score >= 0.5").select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(*docs.columns)


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score, the decision at 0.5, and whether the model never saw its label."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scores = fit_toxicity(docs, read_table(spark, root, "labels")).score(docs)
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))

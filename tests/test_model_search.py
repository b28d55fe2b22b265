"""How fits are spread and shared: training tables, parts of the vectors, folds and grids."""

from __future__ import annotations

import pytest
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import functions as F

from skylane.operators import models
from skylane.plans import search, training


def vectors(spark):
    x = F.pmod(F.col("id") * 37, F.lit(101)) / 10.0
    return spark.range(0, 300, 1, 2).select(
        array_to_vector(F.array(x, F.pmod("id", F.lit(7)).cast("double"))).alias("features"),
        (x + F.pmod("id", F.lit(5)) > 7).cast("double").alias("label"), F.pmod("id", F.lit(3)).cast("int").alias("fold"))


def test_trees_are_grown_on_more_parts_than_linear_models():
    assert [models.vector_parts(n, "gbt") for n in (9_999, 92_000, 5_000_000, 40_000_000)] == [1, 10, 97, 201]
    assert [models.vector_parts(n, "logistic_cv") for n in (92_000, 5_000_000)] == [1, 26]


def test_grid_fits_a_converged_setting_once_and_finds_the_same(spark, monkeypatch):
    fits, fit = [], LogisticRegression._fit
    monkeypatch.setattr(LogisticRegression, "_fit", lambda self, rows: fits.append(1) or fit(self, rows))
    found = []
    for regression, search_kind in ((LogisticRegression, CrossValidator), (models.LogisticGrid, models.FoldSearch)):
        est = regression(tol=1e-6)
        grid = (ParamGridBuilder().addGrid(est.regParam, [0.3, 0.01]).addGrid(est.maxIter, [1, 60, 100]).build())
        fits.clear()
        fitted = search_kind(estimator=est, estimatorParamMaps=grid, numFolds=3, foldCol="fold", parallelism=4,
                             evaluator=MulticlassClassificationEvaluator(metricName="accuracy")).fit(vectors(spark))
        found.append((fitted.avgMetrics, fitted.bestModel.coefficients.toArray().tolist(), len(fits)))
    assert found[0][:2] == found[1][:2]
    assert (found[0][2], found[1][2]) == (19, 13)  # per fold and regularisation 3 and 2 fits, then the last one


def test_an_empty_fold_is_refused(spark):
    est = models.LogisticGrid()
    with pytest.raises(ValueError, match="empty"):
        models.FoldSearch(estimator=est, estimatorParamMaps=ParamGridBuilder().addGrid(est.maxIter, [1]).build(), numFolds=4,
                          foldCol="fold", evaluator=MulticlassClassificationEvaluator()).fit(vectors(spark))


def test_both_bundles_of_a_search_come_from_one_training_table(spark, root, monkeypatch):
    built, build = [], training.build_training_table
    for module in (training, search):
        monkeypatch.setattr(module, "build_training_table", lambda *a: built.append(1) or build(*a), raising=False)
    assert search.score_legs(spark, root).columns == ["request_id", "link", "leg_no", "weather_model", "prediction"]
    assert len(built) == 1


def test_forest_grid_grows_the_largest_first_and_finds_the_same(spark, monkeypatch):
    grown, fit = [], RandomForestClassifier._fit
    monkeypatch.setattr(RandomForestClassifier, "_fit", lambda self, rows: grown.append((self.getMaxDepth(), self.getNumTrees())) or fit(self, rows))
    found = []
    for forest in (RandomForestClassifier, models.ForestGrid):
        est = forest(seed=13)
        grid = ParamGridBuilder().addGrid(est.maxDepth, [1, 4]).addGrid(est.numTrees, [2, 5]).build()
        grown.clear()
        fitted = models.FoldSearch(estimator=est, estimatorParamMaps=grid, numFolds=2, foldCol="fold", parallelism=1,
                                   evaluator=MulticlassClassificationEvaluator(metricName="accuracy")).fit(vectors(spark))
        found.append((fitted.avgMetrics, fitted.bestModel.toDebugString.split("\n", 1)[1]))
    assert grown[:4] == [(4, 5), (4, 2), (1, 5), (1, 2)]
    assert found[0] == found[1]


def test_a_grid_of_forests_gets_larger_parts_than_one_forest():
    assert [models.vector_parts(n, "random_forest_cv") for n in (9_999, 92_000, 5_000_000)] == [1, 4, 97]

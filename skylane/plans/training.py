"""Training jobs: cleaned rows, labels, balancing, features, models and evaluation.

Every job starts from the training table built from the raw tables, so its
work grows with them. Model fits read a checkpointed copy of their input
from the shared checkpoint folder, so a lost executor re-reads it instead
of rebuilding the training table.
"""

from __future__ import annotations

import time
from datetime import date

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylane.operators import enrich, features, metrics, models
from skylane.plans.ingest import build_training_table
from skylane.session import cut_lineage, scratch_path
from skylane.sources import delimited

SPLIT_SEED = 7
KEY = features.KEY


def _clean(spark, root, weather=False):
    return features.clean_training_rows(build_training_table(spark, root), weather)


def clean_training_rows(spark: SparkSession, root: str) -> DataFrame:
    """The eighteen used training columns, rows missing a needed one dropped."""
    return _clean(spark, root)


def bucket_delay(spark: SparkSession, root: str, multiclass: bool = False) -> DataFrame:
    """Class label of the gate delay and bucket of the rated mean delay."""
    return features.bucket_delay(_clean(spark, root), multiclass).select(
        *KEY, "label", "delay_mean_bucket")


def bucket_weather(spark: SparkSession, root: str) -> DataFrame:
    """Temperature range and wind sector of the weather-complete training rows."""
    return features.bucket_weather(_clean(spark, root, weather=True)).select(
        *KEY, "temp_bucket", "wind_sector")


def _labelled(spark, root, weather=False, multiclass=False):
    return features.bucket_delay(_clean(spark, root, weather), multiclass)


def _encoded(spark, root, weather=False):
    rows = _labelled(spark, root, weather).drop("delay_mean_bucket")
    rows = cut_lineage(rows)
    return models.fit_features(rows, weather, False).transform(rows)


def index_categories(spark: SparkSession, root: str) -> DataFrame:
    """Each categorical feature indexed by descending frequency."""
    return _encoded(spark, root).select(*KEY, *[f"{c}_idx" for c in models.categories(False)])


def one_hot(spark: SparkSession, root: str) -> DataFrame:
    """One-hot vectors of the category indexes, last category dropped, as arrays."""
    rows = _encoded(spark, root)
    vector = lambda c: vector_to_array(c) if c in rows.columns else F.array().cast("array<double>")
    return rows.select(*KEY, *[vector(f"{c}_vec").alias(f"{c}_vec") for c in models.categories(False)])


def assemble_features(spark: SparkSession, root: str, weather: bool = False) -> DataFrame:
    """The feature vector in the fixed training order, as an array."""
    return _encoded(spark, root, weather).select(*KEY, vector_to_array("features").alias("features"))


def _split_rows(training, weather=False, multiclass=False, seed=SPLIT_SEED):
    rows = features.bucket_delay(features.clean_training_rows(training, weather), multiclass).drop("delay_mean_bucket")
    return features.train_test_split(rows, seed)


def _split(spark, root, weather=False, multiclass=False, seed=SPLIT_SEED):
    return _split_rows(build_training_table(spark, root), weather, multiclass, seed)


def train_test_split(spark: SparkSession, root: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Seeded 75/25 split of the cleaned training rows."""
    return features.train_test_split(_clean(spark, root), seed).select(*KEY, "part")


def _train_part(spark, root, multiclass=False):
    return _split(spark, root, multiclass=multiclass).filter(F.col("part") == "train")


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Binary class weights of the training part."""
    return features.class_weights(_train_part(spark, root)).select(*KEY, "label", "weight")


def undersample_binary(spark: SparkSession, root: str, seed: int = 36) -> DataFrame:
    """The training part with on-time rows undersampled for tree models."""
    return features.undersample_binary(_train_part(spark, root), seed).select(*KEY, "label")


def undersample_multiclass(spark: SparkSession, root: str, seed: int = 36) -> DataFrame:
    """The multiclass training part with every class cut to about the smallest one."""
    return features.undersample_multiclass(_train_part(spark, root, multiclass=True),
                                           seed).select(*KEY, "label")


def rating_rule_baseline(spark: SparkSession, root: str) -> DataFrame:
    """The rating rule's late/on-time prediction for every training row."""
    return metrics.rating_rule_baseline(build_training_table(spark, root))


def evaluate_rating_rule(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and recalls of the rating rule on the training table."""
    return metrics.evaluate_predictions(rating_rule_baseline(spark, root))


def class_counts(spark: SparkSession, root: str, multiclass: bool = False) -> DataFrame:
    """Training rows per delay class, with the minority class marked."""
    return metrics.class_counts(_labelled(spark, root, multiclass=multiclass))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the rating rule's predictions by actual and predicted class."""
    scored = rating_rule_baseline(spark, root).filter(F.col("prediction").isNotNull())
    return metrics.confusion_matrix(scored)


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and recalls in percent from the rating rule's confusion matrix."""
    return metrics.classification_metrics(confusion_matrix(spark, root))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """ROC points and AUC of the rated mean delay as a score of lateness."""
    rows = build_training_table(spark, root).select(
        F.col("delay_mean").alias("score"),
        features.delay_label(F.col("departure_gate_delay")).alias("label"))
    return metrics.roc_auc(rows)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlations among five weather and five rating measures."""
    return metrics.correlation_matrix(build_training_table(spark, root))


CHI_FEATURES = ["departure_airport", "arrival_airport", "carrier", "dep_month", "arr_month",
                "dep_weekday", "arr_weekday", "dep_day_part", "arr_day_part"]


def chi_square(spark: SparkSession, root: str) -> DataFrame:
    """Independence test of the late label against nine categorical flight features."""
    rows = enrich.add_calendar_features(_labelled(spark, root))
    return metrics.chi_square(rows, CHI_FEATURES)


# Models ------------------------------------------------------------------

def prepared_parts(spark: SparkSession, root: str, algorithm: str, weather: bool = False,
                   multiclass: bool = False, seed: int = SPLIT_SEED
                   ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(training rows ready to fit, the whole training part, the test part).

    The split comes first and is stored once for all that reads it; only the training part is balanced, by class
    weights or undersampling as the algorithm needs.
    """
    split = cut_lineage(_split(spark, root, weather, multiclass, seed))
    train, test = split.filter(F.col("part") == "train"), split.filter(F.col("part") == "test")
    return _balanced(train, algorithm, multiclass), train, test


def _balanced(train, algorithm, multiclass=False):
    how = models.balancing(algorithm, multiclass)
    if how == "weights":
        return features.class_weights(train)
    if how == "undersample":
        return features.undersample_multiclass(train) if multiclass else features.undersample_binary(train)
    return train


def fit_weather_bundles(training: DataFrame, algorithm: str) -> dict:
    """The binary bundles with (True) and without weather (False), both from one stored copy of the training table."""
    stored = cut_lineage(training.select(*KEY, *features.USED))
    weighted = models.balancing(algorithm, False) == "weights"
    return {weather: models.fit_bundle(_balanced(_split_rows(stored, weather).filter(F.col("part") == "train"), algorithm),
                                       algorithm, weather, weighted=weighted) for weather in (True, False)}


def train_and_predict(spark: SparkSession, root: str, algorithm: str, weather: bool = False,
                      multiclass: bool = False, overrides: dict | None = None,
                      seed: int = SPLIT_SEED):
    """Fit one bundle on the prepared training rows; return (bundle, test predictions, test part)."""
    fit_rows, _, test = prepared_parts(spark, root, algorithm, weather, multiclass, seed)
    weighted = models.balancing(algorithm, multiclass) == "weights"
    bundle = models.fit_bundle(fit_rows, algorithm, weather, multiclass, weighted, overrides)
    return bundle, bundle.transform(test), test


def _predictions(spark, root, algorithm, overrides=None, extra=()):
    bundle, pred, _ = train_and_predict(spark, root, algorithm, overrides=overrides)
    settings = models.chosen_settings(bundle)
    cols = [*KEY, "label", "prediction"]
    return pred.select(*cols, *[F.lit(settings[k]).alias(name) for k, name in extra])


def train_random_forest(spark: SparkSession, root: str, overrides: dict | None = None) -> DataFrame:
    """Random forest predictions for the held-out flights."""
    return _predictions(spark, root, "random_forest", overrides)


def train_random_forest_cv(spark: SparkSession, root: str, overrides: dict | None = None
                           ) -> DataFrame:
    """Cross-validated random forest predictions with the chosen bins, depth and trees."""
    out = _predictions(spark, root, "random_forest_cv", overrides,
                       extra=(("maxBins", "max_bins"), ("maxDepth", "max_depth"),
                              ("numTrees", "num_trees")))
    return out.select(*KEY, "label", "prediction", F.col("max_bins").cast("int"),
                      F.col("max_depth").cast("int"), F.col("num_trees").cast("int"))


def train_gbt(spark: SparkSession, root: str, overrides: dict | None = None) -> DataFrame:
    """Boosted-trees predictions and probability of lateness for the held-out flights."""
    _, pred, _ = train_and_predict(spark, root, "gbt", overrides=overrides)
    return models.probability_of_late(pred).select(*KEY, "label", "prediction", "probability_1")


def train_linear_svm_cv(spark: SparkSession, root: str, overrides: dict | None = None) -> DataFrame:
    """Cross-validated weighted linear SVM predictions with the chosen regularisation."""
    out = _predictions(spark, root, "linear_svm_cv", overrides,
                       extra=(("regParam", "reg_param"),))
    return out.select(*KEY, "label", "prediction", F.col("reg_param").cast("double"))


def train_logistic_cv(spark: SparkSession, root: str, overrides: dict | None = None) -> DataFrame:
    """Cross-validated logistic regression predictions with the chosen settings."""
    out = _predictions(spark, root, "logistic_cv", overrides,
                       extra=(("regParam", "reg_param"), ("elasticNetParam", "elastic_net"),
                              ("maxIter", "max_iter")))
    return out.select(*KEY, "label", "prediction", F.col("reg_param").cast("double"),
                      F.col("elastic_net").cast("double"), F.col("max_iter").cast("int"))


def train_ovr_logistic(spark: SparkSession, root: str, overrides: dict | None = None) -> DataFrame:
    """One-vs-rest logistic regression predictions for the held-out flights."""
    return _predictions(spark, root, "ovr_logistic", overrides)


def train_ovr_svm(spark: SparkSession, root: str, overrides: dict | None = None) -> DataFrame:
    """One-vs-rest linear SVM predictions for the held-out flights."""
    return _predictions(spark, root, "ovr_svm", overrides)


def train_mlp(spark: SparkSession, root: str, overrides: dict | None = None) -> DataFrame:
    """Multilayer perceptron predictions for the held-out flights."""
    return _predictions(spark, root, "mlp", overrides)


def train_naive_bayes(spark: SparkSession, root: str, overrides: dict | None = None) -> DataFrame:
    """Multinomial naive Bayes predictions for the held-out flights."""
    return _predictions(spark, root, "naive_bayes", overrides)


def feature_importance(spark: SparkSession, root: str, algorithm: str = "random_forest",
                       overrides: dict | None = None) -> DataFrame:
    """Named feature importances of a trained forest, ranked."""
    bundle, _, _ = train_and_predict(spark, root, algorithm, overrides=overrides)
    scores = bundle.stages[-1].featureImportances.toArray().tolist()
    names = models.feature_names(bundle, weather=False)
    order = sorted(range(len(scores)), key=lambda i: (-scores[i], i))
    rank = {pos: r + 1 for r, pos in enumerate(order)}
    rows = [(i, names[i] if i < len(names) else f"f{i}", float(scores[i]), rank[i])
            for i in range(len(scores))]
    return spark.createDataFrame(rows, "position int, name string, score double, rank int")


def train_and_evaluate(training: DataFrame, model_root: str, run_log: str, algorithm: str = "gbt",
                       weather: bool = False, multiclass: bool = False, seed: int = SPLIT_SEED,
                       overrides: dict | None = None, run_date: date | None = None) -> DataFrame:
    """Train one delay classifier, save its bundle, log the run and report test metrics.

    The split precedes balancing; n_train is the training part before
    balancing and n_test the whole test part, so accuracy counts test rows
    the bundle cannot score as wrong. Binary runs of models other than the
    perceptron are appended to the run log.
    """
    spark = training.sparkSession
    run_date = run_date or date.today()
    split = cut_lineage(_split_rows(training, weather, multiclass, seed))
    train, test = split.filter(F.col("part") == "train"), split.filter(F.col("part") == "test")
    weighted = models.balancing(algorithm, multiclass) == "weights"
    started = time.monotonic()
    bundle = models.fit_bundle(_balanced(train, algorithm, multiclass), algorithm, weather, multiclass, weighted, overrides)
    models.save_bundle(bundle, model_root, algorithm, run_date.isoformat(), weather)
    pred = bundle.transform(test).select("label", "prediction")
    cm = metrics.confusion_matrix(pred)
    counts = split.groupBy().agg(F.count_if(F.col("part") == "train").alias("n_train"),
                                 F.count_if(F.col("part") == "test").alias("n_test"))
    recalls = metrics.classification_metrics(cm).select("recall_0", "recall_1")
    correct = cm.agg(F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n"))
                           .otherwise(0)).alias("_correct"))
    report = cut_lineage(
        counts.crossJoin(correct).crossJoin(recalls).select(
            F.lit(algorithm).alias("algorithm"), F.lit(weather).alias("weather"),
            F.lit(multiclass).alias("multiclass"), "n_train", "n_test",
            F.try_divide(100.0 * F.coalesce(F.col("_correct"), F.lit(0)), F.col("n_test"))
             .alias("accuracy"), "recall_0", "recall_1"))
    seconds = int(round(time.monotonic() - started))
    if not multiclass and algorithm != "mlp":
        delimited.append_run_log(report, run_log, algorithm, weather, run_date, seconds)
    return report


def _scratch(spark, name):
    return scratch_path(spark, name)


def train_and_evaluate_delay_model(spark: SparkSession, root: str, algorithm: str = "gbt",
                                   weather: bool = False, multiclass: bool = False,
                                   overrides: dict | None = None) -> DataFrame:
    """Train the deployed boosted-trees model on the training table and report its test metrics."""
    folder = _scratch(spark, "delay-model")
    return train_and_evaluate(build_training_table(spark, root), f"{folder}/models",
                              f"{folder}/run_log", algorithm, weather, multiclass,
                              overrides=overrides)


def model_roundtrip(spark: SparkSession, root: str, algorithm: str = "naive_bayes") -> DataFrame:
    """Predictions of a bundle before saving and after reloading it, per test row."""
    bundle, pred, test = train_and_predict(spark, root, algorithm)
    folder = _scratch(spark, "bundle")
    today = date.today().isoformat()
    models.save_bundle(bundle, folder, algorithm, today, False)
    reloaded = models.load_bundle(folder, algorithm, today, False)
    before = pred.select(*KEY, F.col("prediction").alias("prediction_before"))
    after = reloaded.transform(test).select(*[F.col(k).alias(f"_{k}") for k in KEY],
                                            F.col("prediction").alias("prediction_after"))
    return before.join(after, [F.col(k) == F.col(f"_{k}") for k in KEY]).drop(
        *[f"_{k}" for k in KEY])


def append_run_log(spark: SparkSession, root: str) -> DataFrame:
    """The run log after appending one naive Bayes training run to an empty log."""
    folder = _scratch(spark, "run-log")
    train_and_evaluate(build_training_table(spark, root), f"{folder}/models", f"{folder}/log",
                       "naive_bayes")
    return delimited.read_run_log(spark, f"{folder}/log")


def export_training_layout(spark: SparkSession, root: str) -> DataFrame:
    """The training table written as ';' text with a header and read back by position."""
    path = f"{_scratch(spark, 'training-text')}/training"
    delimited.write_training_text(build_training_table(spark, root), path)
    return delimited.read_training_text(spark, path)


def route_punctuality(spark: SparkSession, root: str) -> DataFrame:
    """Observed late share and mean gate delay per route and carrier beside the rated mean delay."""
    return metrics.route_punctuality(build_training_table(spark, root))

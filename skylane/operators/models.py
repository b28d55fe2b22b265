"""Delay classifiers as Spark ML pipelines.

One bundle (a PipelineModel) carries everything from a cleaned training row
to a prediction: calendar features, bucket splits, category indexes, one-hot
encoders, the assembler and the classifier. Saving and loading the bundle
as one unit keeps scoring consistent with training.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future
from threading import Lock

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (LinearSVC, LogisticRegression,
                                       MultilayerPerceptronClassifier, NaiveBayes, OneVsRest,
                                       RandomForestClassifier)
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import (Bucketizer, OneHotEncoder, SQLTransformer, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylane.functions.times import MONTHS, WEEKDAYS
from skylane.operators.boosting import SparseGBTClassifier
from skylane.operators.features import KEY, TEMPERATURE_SPLITS, WIND_SPLITS, delay_splits
from skylane.session import cut_lineage

ROWS_PER_PART = 200_000
# Growing trees costs far more a row than a step of a linear model, so trees get smaller parts, up to TREE_PARTS.
# Every part counts all open nodes of a forest anew. The grid search grows several forests at once, which
# keeps the cores busy with fewer parts.
TREE_ROWS_PER_PART = {"random_forest": 10_000, "random_forest_cv": 30_000, "gbt": 10_000}
TREE_PARTS = 96

CALENDAR = ["dep_month", "arr_month", "dep_weekday", "arr_weekday", "dep_day_part", "arr_day_part"]
BASE_CATEGORIES = ["departure_airport", "arrival_airport", "carrier", *CALENDAR, "delay_mean_bucket"]
WEATHER_CATEGORIES = ["temp_bucket", "condition", "wind_sector"]
RAW_TAIL = ["all_punctual_cumulative", "all_delay_cumulative"]


def categories(weather: bool) -> list[str]:
    """Categorical inputs, indexed by descending frequency."""
    return BASE_CATEGORIES + (WEATHER_CATEGORIES if weather else [])


def feature_layout(weather: bool) -> list[tuple[str, bool]]:
    """The feature order as (input, is_categorical): origin, destination, carrier,
    [temperature bucket, humidity, pressure, wind sector, condition, wind speed],
    six calendar features, mean-delay bucket, then two raw rating measures."""
    head = [("departure_airport", True), ("arrival_airport", True), ("carrier", True)]
    mid = [("temp_bucket", True), ("humidity", False), ("pressure", False),
           ("wind_sector", True), ("condition", True), ("wind_speed", False)] if weather else []
    tail = [(c, True) for c in CALENDAR] + [("delay_mean_bucket", True)] + \
           [(c, False) for c in RAW_TAIL]
    return head + mid + tail


def model_inputs(weather: bool) -> list[str]:
    """Columns a bundle reads from a row; a row missing any of them cannot be scored."""
    base = ["departure_airport", "arrival_airport", "carrier", "departure_local",
            "arrival_local", "delay_mean", *RAW_TAIL]
    return base + (["temp", "humidity", "pressure", "wind_deg", "condition", "wind_speed"]
                   if weather else [])


def _sql_list(values: list[str]) -> str:
    return "array(" + ", ".join(f"'{v}'" for v in values) + ")"


def calendar_stage() -> SQLTransformer:
    """Month, weekday and day part of local departure and arrival, inside the bundle."""
    parts = []
    for side, col in (("dep", "departure_local"), ("arr", "arrival_local")):
        ts = (f"to_timestamp_ntz(substring({col}, 1, 19), \"yyyy-MM-dd'T'HH:mm:ss\")")
        parts += [f"element_at({_sql_list(MONTHS)}, month({ts})) AS {side}_month",
                  f"element_at({_sql_list(WEEKDAYS)}, weekday({ts}) + 1) AS {side}_weekday",
                  f"concat('d', cast(floor(hour({ts}) / 3) AS int)) AS {side}_day_part"]
    return SQLTransformer(statement="SELECT *, " + ", ".join(parts) + " FROM __THIS__")


def fit_features(rows: DataFrame, weather: bool, multiclass: bool) -> PipelineModel:
    """Fitted stages from a cleaned row to the assembled `features` vector.

    k categories become k - 1 entries, so a column with a single category adds
    none and has no vector.
    """
    stages = [calendar_stage(),
              Bucketizer(inputCol="delay_mean", outputCol="delay_mean_bucket",
                         splits=delay_splits(multiclass))]
    if weather:
        stages += [SQLTransformer(statement="SELECT * EXCEPT (wind_deg), CASE WHEN wind_deg BETWEEN 0 AND 360 "
                                            "THEN wind_deg END AS wind_deg FROM __THIS__"),
                   Bucketizer(inputCol="temp", outputCol="temp_bucket", splits=TEMPERATURE_SPLITS),
                   Bucketizer(inputCol="wind_deg", outputCol="wind_sector", splits=WIND_SPLITS)]
    cats = categories(weather)
    stages.append(StringIndexer(inputCols=cats, outputCols=[f"{c}_idx" for c in cats],
                                handleInvalid="skip", stringOrderType="frequencyDesc"))
    indexed = Pipeline(stages=stages).fit(rows)
    varied = [c for c, labels in zip(cats, indexed.stages[-1].labelsArray) if len(labels) > 1]
    encoders = [OneHotEncoder(inputCols=[f"{c}_idx" for c in varied],
                              outputCols=[f"{c}_vec" for c in varied], dropLast=True)] if varied else []
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" if cat else c for c, cat in feature_layout(weather) if not cat or c in varied],
        outputCol="features", handleInvalid="skip")
    encoded = Pipeline(stages=[*encoders, assembler]).fit(indexed.transform(rows))
    return PipelineModel([*indexed.stages, *encoded.stages])


# Default settings of each algorithm; any of them may be overridden.
DEFAULTS = {
    "random_forest": {"numTrees": 300, "impurity": "entropy", "seed": 13},
    "random_forest_cv": {"impurity": "gini", "seed": 13, "maxBins": [100, 200],
                         "maxDepth": [2, 4, 10], "numTrees": [50, 100, 200], "folds": 10},
    "gbt": {"maxIter": 100, "seed": 13},
    "linear_svm_cv": {"maxIter": 30, "regParam": [4.0, 0.2, 0.1], "folds": 15},
    "logistic_cv": {"tol": 1e-6, "regParam": [4.0, 2.0, 0.3, 0.1],
                    "elasticNetParam": [0.0, 0.5, 1.0], "maxIter": [10, 50, 100], "folds": 15},
    "ovr_logistic": {"maxIter": 100, "tol": 1e-6, "fitIntercept": True},
    "ovr_svm": {"maxIter": 250, "tol": 1e-6, "standardization": True},
    "mlp": {"hidden": [7, 3], "blockSize": 128, "seed": 1234, "maxIter": 200},
    "naive_bayes": {"modelType": "multinomial", "smoothing": 1.0},
}
TREE_MODELS = {"random_forest", "random_forest_cv", "gbt"}
BINARY_ONLY = {"gbt", "linear_svm_cv"}


def balancing(algorithm: str, multiclass: bool) -> str:
    """How the training part is balanced: 'undersample', 'weights' or 'none'."""
    if multiclass:
        return "none" if algorithm in ("ovr_logistic", "ovr_svm", "logistic_cv",
                                       "naive_bayes") else "undersample"
    if algorithm in TREE_MODELS:
        return "undersample"
    if algorithm == "mlp":
        return "none"
    return "weights"


def _settings(algorithm: str, overrides: dict | None) -> dict:
    return {**DEFAULTS[algorithm], **(overrides or {})}


class FoldSearch(CrossValidator):
    """Cross-validation over the folds in foldCol, picked by plain filters.

    The base class checks each row's fold by a Python function, twice a fold.
    """

    def _kFold(self, dataset: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
        fold, n = F.col(self.getFoldCol()), self.getNumFolds()
        if dataset.where(fold.between(0, n - 1)).select(fold).distinct().count() < n:
            raise ValueError(f"one of the {n} folds is empty")
        return [(dataset.where(fold != i), dataset.where(fold == i)) for i in range(n)]


class _SharedFits(Iterator):
    """(index, model) of every setting; each thread that asks for the next one fits it."""

    def __init__(self, estimator, dataset, settings):
        self.estimator, self.dataset, self.settings, self.lock = estimator, dataset, settings, Lock()
        self.limits = [s.get(estimator.maxIter, estimator.getMaxIter()) for s in settings]
        self.order = iter(sorted(range(len(settings)), key=lambda i: -self.limits[i]))
        self.longest: dict[tuple, Future] = {}

    def __next__(self):
        with self.lock:
            i = next(self.order)
            rest = tuple(sorted((p.name, v) for p, v in self.settings[i].items() if p.name != "maxIter"))
            first = rest not in self.longest
            longest = self.longest.setdefault(rest, Future())
        if not first:
            model = longest.result()
            if model.summary.totalIterations < self.limits[i]:
                return i, model
        try:
            model = self.estimator.fit(self.dataset, self.settings[i])
        except BaseException as error:
            if first:
                longest.set_exception(error)
            raise
        if first:
            longest.set_result(model)
        return i, model


class LogisticGrid(LogisticRegression):
    """Logistic regression that doesn't repeat equal fits of a grid.

    A fit that converged before some limit of iterations is also the fit under
    that limit, so of settings that differ in maxIter alone the highest is
    fitted first, and the others only if it took longer than they may.
    """

    def fitMultiple(self, dataset, paramMaps):
        return _SharedFits(self.copy(), dataset, paramMaps)


class ForestGrid(RandomForestClassifier):
    """Random forests of a grid, the largest first, so that none is left to grow alone at the end."""

    def fitMultiple(self, dataset, paramMaps):
        nodes = [s.get(self.numTrees, self.getNumTrees()) * 2 ** s.get(self.maxDepth, self.getMaxDepth()) for s in paramMaps]
        order = sorted(range(len(nodes)), key=lambda i: -nodes[i])
        fits = super().fitMultiple(dataset, [paramMaps[i] for i in order])
        return map(lambda fitted: (order[fitted[0]], fitted[1]), fits)


def _grid_search(estimator, grid, evaluator, folds, seed):
    """Cross-validation over folds that a hash of the row's key deals out (column `fold`)."""
    return FoldSearch(estimator=estimator, estimatorParamMaps=grid, evaluator=evaluator,
                          numFolds=folds, foldCol="fold", seed=seed, parallelism=8)


def classifier(algorithm: str, weighted: bool, multiclass: bool, n_features: int | None = None,
               n_labels: int = 2, overrides: dict | None = None):
    """The estimator for one algorithm, with defaults merged with overrides."""
    s = _settings(algorithm, overrides)
    weight = {"weightCol": "weight"} if weighted else {}
    if algorithm == "random_forest":
        return RandomForestClassifier(**s)
    if algorithm == "random_forest_cv":
        rf = ForestGrid(impurity=s["impurity"], seed=s["seed"])
        grid = (ParamGridBuilder().addGrid(rf.maxBins, s["maxBins"])
                .addGrid(rf.maxDepth, s["maxDepth"]).addGrid(rf.numTrees, s["numTrees"]).build())
        ev = (MulticlassClassificationEvaluator(metricName="accuracy") if multiclass
              else BinaryClassificationEvaluator(rawPredictionCol="rawPrediction",
                                                 metricName="areaUnderROC"))
        return _grid_search(rf, grid, ev, s["folds"], s["seed"])
    if algorithm == "gbt":
        return SparseGBTClassifier(**s)
    if algorithm == "linear_svm_cv":
        svm = LinearSVC(maxIter=s["maxIter"], **weight)
        grid = ParamGridBuilder().addGrid(svm.regParam, s["regParam"]).build()
        return _grid_search(svm, grid, MulticlassClassificationEvaluator(metricName="accuracy"),
                            s["folds"], s.get("seed", 13))
    if algorithm == "logistic_cv":
        lr = LogisticGrid(tol=s["tol"], **weight)
        grid = (ParamGridBuilder().addGrid(lr.regParam, s["regParam"])
                .addGrid(lr.elasticNetParam, s["elasticNetParam"])
                .addGrid(lr.maxIter, s["maxIter"]).build())
        return _grid_search(lr, grid, MulticlassClassificationEvaluator(metricName="accuracy"),
                            s["folds"], s.get("seed", 13))
    if algorithm == "ovr_logistic":
        return OneVsRest(classifier=LogisticRegression(maxIter=s["maxIter"], tol=s["tol"],
                                                       fitIntercept=s["fitIntercept"]), **weight)
    if algorithm == "ovr_svm":
        return OneVsRest(classifier=LinearSVC(maxIter=s["maxIter"], tol=s["tol"],
                                              standardization=s["standardization"]), **weight)
    if algorithm == "mlp":
        return MultilayerPerceptronClassifier(
            layers=[int(n_features), *s["hidden"], int(n_labels)], blockSize=s["blockSize"],
            seed=s["seed"], maxIter=s["maxIter"])
    if algorithm == "naive_bayes":
        return NaiveBayes(modelType=s["modelType"], smoothing=s["smoothing"], **weight)
    raise ValueError(f"unknown algorithm {algorithm!r}")


def vector_parts(rows: int, algorithm: str) -> int:
    """In how many parts the vectors of a fit are stored; it depends on the rows alone, so reruns agree."""
    parts = rows // ROWS_PER_PART
    return 1 + (max(parts, min(rows // TREE_ROWS_PER_PART[algorithm], TREE_PARTS)) if algorithm in TREE_MODELS else parts)


def fit_bundle(train: DataFrame, algorithm: str, weather: bool = False, multiclass: bool = False,
               weighted: bool = False, overrides: dict | None = None) -> PipelineModel:
    """Fit the feature stages and the classifier on labelled training rows as one bundle.

    The classifier reads a stored table of vectors, dealt and sorted by the row
    key, so the many passes of a fit or a grid search don't build the features
    anew, and its random draws don't depend on how the rows came.
    """
    if multiclass and algorithm in BINARY_ONLY:
        raise ValueError(f"{algorithm} is binary only")
    prepared = fit_features(train, weather, multiclass)
    folds = _settings(algorithm, overrides).get("folds", 1)
    parts = vector_parts(train.count(), algorithm)
    vectors = prepared.transform(train).select(
        *KEY, "features", "label", *(["weight"] if weighted else []),
        F.pmod(F.xxhash64(*KEY), F.lit(folds)).cast("int").alias("fold"))
    vectors = cut_lineage(vectors.repartition(parts, *KEY).sortWithinPartitions(*KEY))
    n_features = n_labels = None
    if algorithm == "mlp":
        n_features = len(vectors.first()["features"])
        n_labels = int(train.agg(F.max("label")).first()[0]) + 1
    est = classifier(algorithm, weighted, multiclass, n_features, n_labels or 2, overrides)
    return PipelineModel([*prepared.stages, est.fit(vectors)])


def bundle_path(root: str, algorithm: str, date: str, weather: bool) -> str:
    """root/algorithm/date/Y|N: where one bundle is stored."""
    return f"{root.rstrip('/')}/{algorithm}/{date}/{'Y' if weather else 'N'}"


def save_bundle(model: PipelineModel, root: str, algorithm: str, date: str, weather: bool) -> str:
    """Save a bundle and then enter it in the catalogue, so that an entry always has a whole bundle."""
    path = bundle_path(root, algorithm, date, weather)
    model.write().overwrite().save(path)
    entry = SparkSession.getActiveSession().createDataFrame([(algorithm, date, weather)], CATALOGUE)
    entry.withColumn("saved_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(_catalogue_path(root))
    return path


CATALOGUE = "algorithm string, date string, weather boolean"


def _catalogue_path(root: str) -> str:
    return f"{root.rstrip('/')}/catalogue"


def bundle_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """algorithm, date, weather and saved_at of every bundle saved below root, one row each."""
    return (spark.read.parquet(_catalogue_path(root)).groupBy("algorithm", "date", "weather")
            .agg(F.max("saved_at").alias("saved_at")))


def newest_bundle(spark: SparkSession, root: str, weather: bool, algorithm: str | None = None,
                  until: str | None = None) -> PipelineModel:
    """The latest saved bundle with or without weather, of one algorithm or any, dated `until` (ISO text) or before.

    Of bundles of one date the one saved last is taken. Fails with LookupError if none fits.
    """
    fitting = bundle_catalogue(spark, root).where(F.col("weather") == weather)
    if algorithm:
        fitting = fitting.where(F.col("algorithm") == algorithm)
    if until:
        fitting = fitting.where(F.col("date") <= until)
    found = fitting.orderBy(F.desc("date"), F.desc("saved_at"), "algorithm").first()
    if found is None:
        raise LookupError(f"no bundle with weather={weather} below {root} fits")
    return load_bundle(root, found["algorithm"], found["date"], weather)


def load_bundle(root: str, algorithm: str, date: str, weather: bool) -> PipelineModel:
    return PipelineModel.load(bundle_path(root, algorithm, date, weather))


def chosen_settings(model: PipelineModel) -> dict:
    """The settings a cross-validated classifier picked, read from the fitted model."""
    est = model.stages[-1]
    best = getattr(est, "bestModel", est)
    out = {}
    for name in ("maxBins", "maxDepth", "numTrees", "regParam", "elasticNetParam", "maxIter"):
        if best.hasParam(name):
            out[name] = best.getOrDefault(best.getParam(name))
    return out


def feature_names(model: PipelineModel, weather: bool) -> list[str]:
    """Name of each feature position: 'input=value' for one-hot entries, else the column."""
    indexer = next(s for s in model.stages if hasattr(s, "labelsArray"))
    labels = dict(zip(categories(weather), indexer.labelsArray))
    names = []
    for col, is_cat in feature_layout(weather):
        if is_cat:
            names += [f"{col}={v}" for v in labels[col][:-1]]
        else:
            names.append(col)
    return names


def probability_of_late(predictions: DataFrame) -> DataFrame:
    return predictions.withColumn("probability_1", F.get(vector_to_array("probability"), 1))


def score_with_bundles(legs: DataFrame, flags: DataFrame, bundles: dict) -> DataFrame:
    """Score each leg with the bundle its request's weather flag picks.

    bundles maps True (with weather) and False (without) to a PipelineModel.
    A leg lacking a needed input, or with a category the bundle never saw,
    is unscored, and an itinerary with any unscored leg loses all its rows.
    The legs are stored first, as both bundles and the counts read them.
    """
    legs = cut_lineage(legs.select("request_id", "link", "leg_no", *model_inputs(True)))
    f = flags.select(F.col("request_id").alias("_rid"), "weather_available")
    joined = legs.join(f, F.col("request_id") == F.col("_rid")).drop("_rid")
    parts = []
    for with_weather, bundle in bundles.items():
        rows = (joined.filter(F.col("weather_available") == F.lit(with_weather))
                      .na.drop(subset=model_inputs(with_weather)))
        parts.append(bundle.transform(rows).select(
            "request_id", "link", "leg_no", F.lit(with_weather).alias("weather_model"),
            F.col("prediction").cast("double").alias("prediction")))
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    need = legs.groupBy("request_id", "link").agg(F.count(F.lit(1)).alias("_legs"))
    have = scored.groupBy(F.col("request_id").alias("_r"), F.col("link").alias("_l")) \
                 .agg(F.count(F.lit(1)).alias("_scored"))
    complete = (need.join(have, (F.col("request_id") == F.col("_r"))
                          & F.col("link").eqNullSafe(F.col("_l")))
                    .filter(F.col("_legs") == F.col("_scored"))
                    .select(F.col("request_id").alias("_r"), F.col("link").alias("_l")))
    return scored.join(complete, (F.col("request_id") == F.col("_r"))
                       & F.col("link").eqNullSafe(F.col("_l")), "left_semi")

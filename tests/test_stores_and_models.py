"""Restart safety of the stores and the stream; laws of the trained models."""

from __future__ import annotations

import os
import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from skylane.operators import forecasts, models
from skylane.plans import ingest, search, training
from skylane.sources import store
from tests.conftest import data_root


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="skylane-test-")


def test_first_write_wins_store_is_idempotent(spark, root):
    path = f"{_fresh()}/status"
    docs = ingest.ingest_route_status(spark, root).select("status_id", "fetch_id", "n_flights")
    first = store.append_new_keys(docs, path, "status_id").count()
    again = store.append_new_keys(docs, path, "status_id").count()
    stored = spark.read.parquet(path)
    assert first == stored.count() and again == 0
    assert stored.select("status_id").distinct().count() == stored.count()


def test_ingest_adds_only_new_keys_to_a_store(spark, root):
    for job, key in ((ingest.ingest_route_status, "status_id"), (ingest.ingest_route_ratings, "rating_id"),
                     (ingest.ingest_forecasts, "forecast_id")):
        path, full = f"{_fresh()}/store", f"{_fresh()}/full"
        whole = job(spark, root, full)
        spark.read.parquet(full).where(F.xxhash64(key) % 2 == 0).write.parquet(path)  # what an earlier run left
        again = job(spark, root, path)
        assert again.count() == whole.count() == again.select(key).distinct().count() > 0
        assert job(spark, root, path).exceptAll(whole).isEmpty()


def test_flights_read_from_the_store_equal_those_of_the_documents(spark, root):
    path = f"{_fresh()}/status"
    ingest.ingest_route_status(spark, root, path)
    stored, fetched = ingest.stored_flights(spark, path), ingest.flatten_flights(spark, root)
    assert stored.count() == fetched.count() > 0
    assert stored.exceptAll(fetched).isEmpty()


def test_two_partial_runs_of_the_training_table_equal_one_whole_run(spark, root):
    path = f"{_fresh()}/training"
    flights, known = ingest.flatten_flights(spark, root), (ingest.stored_forecasts(spark, root), ingest.first_ratings(spark, root))
    ingest.extend_training_table(flights.where("month <= 3"), *known, path)
    first = spark.read.parquet(path).count()
    both = ingest.write_training_table(spark, root, path)
    whole = ingest.build_training_table(spark, root)
    assert 0 < first < both.count() == whole.count()
    assert both.exceptAll(whole).isEmpty()
    assert ingest.write_training_table(spark, root, path).count() == whole.count()


def test_stored_forecasts_keep_their_slots(spark, root):
    path = f"{_fresh()}/forecasts"
    ingest.ingest_forecasts(spark, root, path)
    slots = forecasts.localize_forecasts(spark.read.parquet(path))
    assert not slots.isEmpty() and slots.exceptAll(ingest.localize_forecasts(spark, root)).isEmpty()


def test_search_uses_the_newest_saved_models_and_trains_none(spark, root, monkeypatch):
    folder = _fresh()
    for day in (date(2024, 5, 1), date(2024, 6, 1)):
        search.train_search_models(spark, root, folder, "naive_bayes", day)
    loaded = []
    monkeypatch.setattr(models, "fit_bundle", None)
    load = models.load_bundle
    monkeypatch.setattr(models, "load_bundle", lambda *names: loaded.append(names[1:]) or load(*names))
    rows = search.search_with_saved_models(spark, root, folder).collect()
    assert sorted(loaded) == [("naive_bayes", "2024-06-01", False), ("naive_bayes", "2024-06-01", True)]
    assert rows and all(r.predicted_delay in (0, 15, 30) for r in rows)
    models.newest_bundle(spark, f"{folder}/models", True, until="2024-05-31")
    assert loaded[-1] == ("naive_bayes", "2024-05-01", True)
    with pytest.raises(LookupError):
        models.newest_bundle(spark, f"{folder}/models", True, "gbt")


def test_one_wrong_wind_direction_does_not_end_a_fit(spark, root):
    row = {"departure_airport": "AAA", "arrival_airport": "BBB", "carrier": "XX", "departure_local": "2024-01-01T10:00:00.000",
           "arrival_local": "2024-01-01T12:00:00.000", "delay_mean": 3.0, "all_punctual_cumulative": 1.0, "all_delay_cumulative": 1.0,
           "temp": 280.0, "humidity": 50.0, "pressure": 1000.0, "condition": "Rain", "wind_speed": 3.0}
    rows = spark.createDataFrame([row | {"wind_deg": float(d)} for d in (0, 90, 200, 360, 361)])
    assert models.fit_features(rows, weather=True, multiclass=False).transform(rows).count() == 4


def test_most_priced_itineraries_have_a_delay(spark):
    rows = search.search_itineraries(spark, data_root("sf0.1")).where("price is not null")
    known, total = rows.selectExpr("count(predicted_delay)", "count(*)").first()
    assert known > 0.8 * total > 0


def test_bundle_roundtrip_predicts_the_same(spark, root):
    rows = training.model_roundtrip(spark, root).collect()
    assert rows and all(r.prediction_before == r.prediction_after for r in rows)


def test_predictions_are_training_labels_and_deterministic(spark, root):
    a = training.train_naive_bayes(spark, root)
    b = training.train_naive_bayes(spark, root)
    labels = {r.label for r in training.class_counts(spark, root).collect()}
    got = a.collect()
    assert got and {r.prediction for r in got} <= labels
    assert sorted(got) == sorted(b.collect())


def test_training_report_laws(spark, root):
    report = training.train_and_evaluate_delay_model(spark, root, "naive_bayes").first()
    assert report.n_train + report.n_test == training.clean_training_rows(spark, root).count()


def test_training_text_roundtrip(spark, root):
    from tests.compare import norm
    back = training.export_training_layout(spark, root).collect()
    want = ingest.build_training_table(spark, root).collect()
    assert sorted(tuple(map(norm, r)) for r in back) == sorted(tuple(map(norm, r)) for r in want)

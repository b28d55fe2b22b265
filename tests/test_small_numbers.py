"""Small tails, very large weights and columns with one category."""

from __future__ import annotations

import math

from skylane.operators import models, ranking


def test_largest_weight_does_not_overflow(spark):
    totals = spark.createDataFrame([(1, 10.0, 0, 60), (1, 20.0, 0, 60)],
                                   "request_id long, price double, predicted_delay int, duration_min int")
    weights = spark.createDataFrame([(1, 2147483647, 1, 1)], "request_id long, w_price int, w_delay int, w_duration int")
    scores = sorted(r.score for r in ranking.weighted_score(totals, weights).collect())
    assert [round(s, 6) for s in scores] == [-5.0, 5.0]


def test_a_column_with_one_category_adds_no_entry(spark):
    rows = spark.createDataFrame(
        [(origin, "BBB", "XX", "2024-01-01T08:00:00.000", "2024-01-01T10:00:00.000", 5.0, 1.0, 2.0) for origin in ("AAA", "AAA", "CCC")],
        "departure_airport string, arrival_airport string, carrier string, departure_local string, "
        "arrival_local string, delay_mean double, all_punctual_cumulative double, all_delay_cumulative double")
    fitted = models.fit_features(rows, weather=False, multiclass=False)
    assert models.feature_names(fitted, False) == ["departure_airport=AAA", "all_punctual_cumulative", "all_delay_cumulative"]
    assert sorted(r.features.toArray().tolist() for r in fitted.transform(rows).collect()) == [[0, 1, 2], [1, 1, 2], [1, 1, 2]]

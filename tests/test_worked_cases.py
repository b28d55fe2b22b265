"""Hand-worked boundary cases on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skylane.operators import connections, features, forecasts, offers, ranking
from skylane.operators.enrich import add_calendar_features


def _snapshots(spark, rows):
    """Stored snapshots: (airport, forecast_id, fetch_id, fetched_at, slot dt_local list)."""
    data = [(a, fid, fetch, ts, [{"dt": d, "dt_local": d, "main": {"temp": float(d), "humidity": 1.0,
                                                                     "pressure": 2.0},
                                   "weather": [{"main": "Rain"}], "wind": {"speed": 3.0, "deg": 4.0}}
                                  for d in slots])
            for a, fid, fetch, ts, slots in rows]
    schema = ("airport string, forecast_id string, fetch_id long, fetched_at timestamp_ntz, "
              "slots array<struct<dt:long, dt_local:long, main:struct<temp:double, humidity:double, "
              "pressure:double>, weather:array<struct<main:string>>, "
              "wind:struct<speed:double, deg:double>>>")
    df = spark.createDataFrame(data, schema)
    return df.withColumn("dt_1", F.get(F.col("slots"), F.size("slots") - 1)["dt_local"])


def _weather(spark, snaps, times, tolerance):
    flights = spark.createDataFrame([(i, "AAA", t) for i, t in enumerate(times)],
                                    "flight_id int, departure_airport string, dep_epoch long")
    out = forecasts.weather_at_departure(flights, snaps, tolerance)
    return {r.flight_id: (r.forecast_id, r.slot_dt_local) for r in out.collect()}


@pytest.mark.parametrize("tolerance,expected", [
    (5500, {0: 0, 1: 0, 2: None}), (5400, {0: None, 1: 10800, 2: None})])
def test_weather_tolerance_boundaries(spark, tolerance, expected):
    import datetime as dt
    snaps = _snapshots(spark, [("AAA", "S1", 1, dt.datetime(2024, 1, 1), [0, 10800])])
    got = _weather(spark, snaps, [5400, 5460, 10860], tolerance)
    assert {k: v[1] for k, v in got.items()} == expected
    assert got[0][0] == "S1" and got[1][0] == "S1"
    assert got[2][0] is None  # no snapshot reaches past its last slot


def test_weather_picks_smallest_covering_snapshot_only(spark):
    import datetime as dt
    snaps = _snapshots(spark, [
        ("AAA", "late", 2, dt.datetime(2024, 1, 2), [0, 10800, 21600, 32400, 50000]),
        ("AAA", "early", 1, dt.datetime(2024, 1, 1), [30000, 40000]),
        ("AAA", "tie", 3, dt.datetime(2024, 1, 3), [30000, 40000]),
    ])
    # t = 100 chooses 'early' (smallest dt_1 >= t) although only 'late' has a slot near it.
    got = _weather(spark, snaps, [100, 39000, 40001, -10 ** 9], 5500)
    assert got[0] == ("early", None)
    assert got[1] == ("early", 40000)
    assert got[2] == ("late", None)  # past 'early', and no slot of 'late' within tolerance
    assert got[3] == ("early", None)  # far in the past: the first snapshot, no slot


def _legs(spark):
    leg = {"carrierFsCode": "AA", "flightNumber": "1", "departureAirportFsCode": "X",
           "arrivalAirportFsCode": "Y", "departureTime": "2024-01-01T10:00:00.000",
           "arrivalTime": "2024-01-01T11:00:00.000",
           "codeshares": [{"carrierFsCode": "BB", "flightNumber": "2"},
                          {"carrierFsCode": "CC", "flightNumber": None},
                          {"carrierFsCode": "aa", "flightNumber": "1"}]}
    leg2 = dict(leg, codeshares=[{"carrierFsCode": "DD", "flightNumber": "4"}])
    schema = ("request_id long, connection_id string, direct boolean, n_legs int, "
              "legs array<struct<carrierFsCode:string, flightNumber:string, "
              "departureAirportFsCode:string, arrivalAirportFsCode:string, departureTime:string, "
              "arrivalTime:string, codeshares:array<struct<carrierFsCode:string, flightNumber:string>>>>")
    return spark.createDataFrame([(1, "c1", False, 2, [leg, leg2]), (1, "c2", True, 1, [leg])], schema)


def test_codeshare_variants_and_products(spark):
    v = connections.expand_leg_codeshares(_legs(spark)).filter("connection_id = 'c2'")
    assert sorted((r.carrier, r.flight_number) for r in v.collect()) == [
        ("AA", "1"), ("BB", "2"), ("CC", None)]
    itins = connections.combine_legs(_legs(spark))
    assert itins.filter("connection_id = 'c1'").count() == 3 * 2
    direct = itins.filter("connection_id = 'c2'").collect()
    assert len(direct) == 3 and all(r.carrier_2 is None for r in direct)
    partners = {r.variant_no: r.partners for r in connections.expand_leg_codeshares(
        _legs(spark), with_partners=True).filter("connection_id = 'c2'").collect()}
    assert [(p.carrier, p.flight_number) for p in partners[0]] == [("BB", "2"), ("CC", None)]


@pytest.mark.parametrize("n_flights,n_codeshares,expected", [
    (1, 0, 1), (1, 1, 1), (2, 0, 1), (2, 1, 6), (1, 2, 6)])
def test_offer_permutation_counts(spark, n_flights, n_codeshares, expected):
    row = (1, 0, [f"F{i} {i}" for i in range(n_flights)], [f"C{i} {i}" for i in range(n_codeshares)])
    df = spark.createDataFrame([row], "request_id long, offer_no int, flights array<string>, "
                                      "codeshares array<string>")
    assert offers.permute_offer_codeshares(df).count() == expected


def test_offer_normalisation(spark):
    df = spark.createDataFrame(
        [("AA 12", "7:05", "2h 5m", "1.349"), ("BB x", "12:00", "2h", "Info"), (None, None, "45m", None)],
        "label_1 string, dep_time_1 string, duration string, price string")
    df = df.select(F.lit(1).alias("request_id"), F.lit(0).alias("offer_no"), F.lit(0).alias("variant_no"),
                   "label_1", F.lit(None).cast("string").alias("label_2"), "dep_time_1",
                   *[F.lit(None).cast("string").alias(c) for c in ("arr_time_1", "dep_time_2", "arr_time_2")],
                   "duration", "price", F.lit("l").alias("link"))
    rows = offers.normalize_offers(df).collect()
    assert [(r.code_1, r.number_1, r.dep_1, r.duration_min, r.price and float(r.price))
            for r in rows] == [("AA", 12, "07:05", 125, 1.35), ("BB", None, "12:00", 120, None),
                               (None, None, None, 45, None)]


def test_direct_offer_is_consumed_by_pass_three(spark):
    itin = spark.createDataFrame(
        [(1, "c", 0, None, True, "AA", "1", "2024-01-01T10:00:00.000", "2024-01-01T11:00:00.000"),
         (1, "c", 1, None, True, "AA", None, "2024-01-01T10:00:00.000", "2024-01-01T11:00:00.000")],
        "request_id long, connection_id string, variant_1 int, variant_2 int, direct boolean, "
        "carrier_1 string, number_1 string, departure_1 string, arrival_1 string")
    for c in ("carrier_2", "number_2", "departure_2", "arrival_2"):
        itin = itin.withColumn(c, F.lit(None).cast("string"))
    offer = spark.createDataFrame(
        [(1, 0, 0, "AA", 1, None, None, "10:00", "11:00", None, None, 60, 100.0, "l")],
        "request_id long, offer_no int, variant_no int, code_1 string, number_1 int, code_2 string, "
        "number_2 int, dep_1 string, arr_1 string, dep_2 string, arr_2 string, duration_min int, "
        "price double, link string").withColumn("price", F.col("price").cast("decimal(12,2)"))
    got = offers.matched_view(offers.match_offers(itin, offer)).collect()
    assert [(r.variant_1, r["pass"]) for r in got] == [(0, 3)]


def _totals(spark, rows):
    df = spark.createDataFrame(rows, "request_id long, link string, price int, "
                                     "duration_min int, predicted_delay int")
    return df.withColumn("price", F.col("price").cast("decimal(12,2)"))


@pytest.mark.parametrize("scale,expected", [("center", [-6.25, -3.75, 10.0]),
                                            ("zscore", [0.25, -0.25, 0.0])])
def test_weighted_score(spark, scale, expected):
    rows = [(1, "A", 100, 300, 30), (1, "B", 200, 240, 0), (1, "C", 300, 180, 15)]
    weights = spark.createDataFrame([(1, 1, 1, 1)], "request_id long, w_price int, w_delay int, "
                                                    "w_duration int")
    out = ranking.weighted_score(_totals(spark, rows), weights, scale)
    got = {r.link: r.score for r in out.collect()}
    assert [round(got[k], 6) for k in "ABC"] == expected


def test_rank_puts_unpriced_last_and_is_per_request(spark):
    rows = [(1, "A", 100, 300, 30), (1, "B", 200, 240, 0), (1, "C", 300, 180, 15),
            (1, "D", None, 100, 0)]
    weights = spark.createDataFrame([(1, 1, 1, 1), (2, 1, 1, 1)],
                                    "request_id long, w_price int, w_delay int, w_duration int")
    ranked = ranking.rank_itineraries(ranking.weighted_score(_totals(spark, rows), weights))
    got = {r.link: (r.rank, r.score) for r in ranked.collect()}
    assert [got[k][0] for k in "ABCD"] == [1, 2, 3, 4] and got["D"][1] == 1000.0
    more = _totals(spark, rows + [(2, "E", 50, 10, 0), (2, "F", 10, 10, 15)])
    again = {r.link: r.rank for r in ranking.rank_itineraries(
        ranking.weighted_score(more, weights)).filter("request_id = 1").collect()}
    assert again == {k: v[0] for k, v in got.items()}


def test_calendar_day_parts(spark):
    df = spark.createDataFrame([("2024-11-04T02:59:00.000",), ("2024-11-04T03:00:00.000",),
                                ("2024-11-04T23:59:00.000",), (None,)], "departure_local string")
    out = add_calendar_features(df.withColumn("arrival_local", F.col("departure_local"))).collect()
    assert [r.dep_day_part for r in out] == ["d0", "d1", "d7", None]
    assert out[0].dep_month == "Nov" and out[0].dep_weekday == "Mon"


def test_buckets(spark):
    df = spark.createDataFrame([(0, 267.9, 19.9), (14, 268.0, 20.0), (15, 308.0, 360.0),
                                (59, None, None), (60, 1.0, 0.0)],
                               "departure_gate_delay int, temp double, wind_deg double")
    df = df.withColumn("delay_mean", F.col("departure_gate_delay").cast("double"))
    binary = [r.label for r in features.bucket_delay(df).collect()]
    multi = [r.label for r in features.bucket_delay(df, multiclass=True).collect()]
    assert binary == [0, 0, 1, 1, 1] and multi == [0, 0, 1, 3, 4]
    w = features.bucket_weather(df).collect()
    assert [r.temp_bucket for r in w][:3] == [0, 1, 2] and [r.wind_sector for r in w][:3] == [0, 1, 17]
    assert w[3].temp_bucket is None and w[3].wind_sector is None


def test_class_weights_and_undersampling_fraction(spark):
    rows = [(f"s{i}", i, 0.0) for i in range(80)] + [(f"s{i}", i, 1.0) for i in range(80, 100)]
    df = spark.createDataFrame(rows, "status_id string, flight_id long, label double")
    w = {r.label: r.weight for r in features.class_weights(df).select("label", "weight").distinct().collect()}
    assert w == pytest.approx({0.0: 0.2, 1.0: 0.8})
    kept = features.undersample_binary(df, seed=36)
    n0 = kept.filter("label = 0").count()
    f = 1.03 * 20 / 80
    assert kept.filter("label = 1").count() == 20
    assert abs(n0 - f * 80) <= 4 * (80 * f * (1 - f)) ** 0.5 + 1
    assert sorted(kept.collect()) == sorted(features.undersample_binary(df.repartition(3), 36).collect())

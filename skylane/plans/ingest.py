"""Ingest jobs: raw status, rating and forecast documents to keyed tables,
and the per-flight training table built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylane.functions.keys import forecast_snapshot_id, rating_snapshot_id, status_snapshot_id
from skylane.functions.times import epoch_seconds, wall_clock
from skylane.operators import enrich, forecasts, ratings, status
from skylane.operators.common import union_all
from skylane.session import scratch_path
from skylane.sources.store import append_new_keys, read_stored
from skylane.tables import read_table


def non_empty_payloads(spark: SparkSession, root: str) -> DataFrame:
    """(source, fetch_id, n_elements) of every status, rating and forecast
    document whose payload array is not empty."""
    return union_all([status.payload_counts(read_table(spark, root, t), t)
                      for t in ("route_status", "route_ratings", "forecasts")])


def routes_without_flights(spark: SparkSession, root: str) -> DataFrame:
    """Fetched route-days whose status document holds no flights."""
    return status.routes_without_flights(read_table(spark, root, "route_status"))


def natural_keys(spark: SparkSession, root: str) -> DataFrame:
    """The natural snapshot key of every raw status, rating and forecast document."""
    st = read_table(spark, root, "route_status")
    rt = read_table(spark, root, "route_ratings")
    fc = read_table(spark, root, "forecasts")
    return union_all([
        st.select(F.lit("route_status").alias("source"), "fetch_id",
                  status_snapshot_id(F.col("request")).alias("natural_id")),
        rt.select(F.lit("route_ratings").alias("source"), "fetch_id",
                  rating_snapshot_id(F.col("request"), F.col("fetched_at")).alias("natural_id")),
        fc.select(F.lit("forecasts").alias("source"), "fetch_id",
                  forecast_snapshot_id(F.col("airport"), F.col("fetched_at")).alias("natural_id")),
    ])


def _kept_in_store(rows: DataFrame, key: str, store: str | None) -> DataFrame:
    """Append the rows with new keys to the table at `store`, a fresh one if None, and read it whole."""
    spark = rows.sparkSession
    path = store or scratch_path(spark, f"{key}-store")
    append_new_keys(rows, path, key)
    return spark.read.parquet(path)


def status_documents(spark: SparkSession, root: str) -> DataFrame:
    """One row per status document, without its flights: the first fetch per route, day and hour."""
    return status.status_documents(read_table(spark, root, "route_status")).select(*status.STATUS_SUMMARY)


def ingest_route_status(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """A summary of the stored status documents after adding those whose key the store lacks.

    The store keeps each document with its trimmed flights; `stored_flights` reads them.
    """
    documents = status.trimmed_documents(read_table(spark, root, "route_status"))
    return _kept_in_store(documents, "status_id", store).select(*status.STATUS_SUMMARY)


FLIGHT_COLUMNS = ["status_id", "flight_id", "departure_airport", "arrival_airport", "year", "month", "day",
                  "carrier", "flight_number", "designator", "departure_local", "departure_utc",
                  "arrival_local", "arrival_utc", "flight_type", "status", "departure_gate_delay"]


def flatten_flights(spark: SparkSession, root: str) -> DataFrame:
    """One row per flight of the stored status documents."""
    return status.flatten_flights(read_table(spark, root, "route_status")).select(*FLIGHT_COLUMNS)


def stored_flights(spark: SparkSession, store: str) -> DataFrame:
    """One row per flight of the status documents in the store that `ingest_route_status` keeps."""
    return status.flatten_documents(spark.read.parquet(store)).select(*FLIGHT_COLUMNS)


def add_local_times(spark: SparkSession, root: str) -> DataFrame:
    """Wall-clock seconds, date and clock of each stored flight's departure and arrival."""
    return (enrich.add_local_times(flatten_flights(spark, root))
            .select("status_id", "flight_id", "dep_epoch", "dep_date", "dep_clock",
                    "arr_epoch", "arr_date", "arr_clock"))


def add_calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """English month, weekday and day part of each stored flight's departure and arrival."""
    return (enrich.add_calendar_features(flatten_flights(spark, root))
            .select("status_id", "flight_id", "dep_month", "arr_month", "dep_weekday",
                    "arr_weekday", "dep_day_part", "arr_day_part"))


def explode_ratings(spark: SparkSession, root: str) -> DataFrame:
    """One row per element of every raw rating document."""
    return ratings.explode_ratings(read_table(spark, root, "route_ratings"))


def first_ratings(spark: SparkSession, root: str) -> DataFrame:
    """One rating per route and flight, first fetched figures winning."""
    return ratings.stored_ratings(read_table(spark, root, "route_ratings"))


def ingest_route_ratings(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The stored ratings after adding those of routes and flights that the store lacks."""
    return _kept_in_store(first_ratings(spark, root), "rating_id", store)


def latest_ratings(spark: SparkSession, root: str) -> DataFrame:
    """One rating per route and flight, the most recently fetched figures winning."""
    return ratings.latest_ratings(read_table(spark, root, "route_ratings"))


def stored_forecasts(spark: SparkSession, root: str) -> DataFrame:
    return forecasts.forecast_snapshots(read_table(spark, root, "forecasts"))


def ingest_forecasts(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The stored forecast snapshots, one per airport and fetch hour with its span bounds, after adding new ones.

    The store also keeps every slot with its local time, so `localize_forecasts` of the operators can read it.
    """
    return _kept_in_store(stored_forecasts(spark, root), "forecast_id", store).select(*forecasts.SNAPSHOT_SUMMARY)


def localize_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """One row per slot of each stored forecast snapshot."""
    return forecasts.localize_forecasts(stored_forecasts(spark, root))


def weather_at_departure(spark: SparkSession, root: str, tolerance: int = enrich.TRAINING_TOLERANCE
                         ) -> DataFrame:
    """The forecast slot at each stored flight's departure airport and time."""
    flights = status.flatten_flights(read_table(spark, root, "route_status"), ("flight_id", "departure_local"))
    flights = flights.select("status_id", "flight_id", "departure_airport",
                             epoch_seconds(wall_clock(F.col("departure_local"))).alias("dep_epoch"))
    return (forecasts.weather_at_departure(flights, stored_forecasts(spark, root), tolerance)
            .select("status_id", "flight_id", "forecast_id", "slot_dt_local",
                    *forecasts.WEATHER_COLUMNS))


def attach_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Each stored flight with its stored rating, NULL measures on a miss."""
    return (ratings.attach_ratings(flatten_flights(spark, root),
                                   first_ratings(spark, root))
            .select("status_id", "flight_id", "rating_id", *ratings.MEASURE_COLUMNS))


def build_training_table(spark: SparkSession, root: str) -> DataFrame:
    """One training row per stored flight: flight fields, departure weather, rating."""
    return enrich.build_training_table(flatten_flights(spark, root),
                                       stored_forecasts(spark, root),
                                       first_ratings(spark, root))


def extend_training_table(flights: DataFrame, snapshots: DataFrame, rated: DataFrame, path: str) -> None:
    """Append training rows of the flights whose status document the table at path lacks.

    Only those flights are joined to weather and ratings. Documents are stored
    once and never change, so all flights of one are in the table or none;
    a run that stops before its commit leaves the table as it was. Rows keep the
    weather and rating that were known when they were added.
    """
    stored = read_stored(flights.sparkSession, path)
    if stored is not None:
        flights = flights.join(stored.select("status_id").distinct(), "status_id", "left_anti")
    enrich.build_training_table(flights, snapshots, rated).write.mode("append").parquet(path)


def write_training_table(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The stored training table after adding the flights it lacks; a fresh table if path is None."""
    path = path or scratch_path(spark, "training-table")
    extend_training_table(flatten_flights(spark, root), stored_forecasts(spark, root), first_ratings(spark, root), path)
    return spark.read.parquet(path)


def refresh_training_table(spark: SparkSession, root: str, cutoff: str = "2024-04-01T00:00", table: str | None = None,
                           target: str | None = None) -> DataFrame:
    """Write the training table anew over all documents and return the rows that are new or have other weather or ratings.

    They are compared with the stored table or, without one, with the table over
    the documents fetched before cutoff. The new table goes to the folder target,
    a fresh one if None; the old one stays until readers move on, so a run that
    stops neither loses nor repeats a row.
    """
    if table is None:
        status_docs, forecast_docs, rating_docs = (
            read_table(spark, root, name).where(F.col("fetched_at") < F.lit(cutoff).cast("timestamp_ntz"))
            for name in ("route_status", "forecasts", "route_ratings"))
        earlier = enrich.build_training_table(status.flatten_flights(status_docs).select(*FLIGHT_COLUMNS),
                                              forecasts.forecast_snapshots(forecast_docs), ratings.stored_ratings(rating_docs))
    else:
        earlier = spark.read.parquet(table)
    target = target or scratch_path(spark, "training-table")
    build_training_table(spark, root).write.parquet(target)
    return enrich.training_changes(spark.read.parquet(target), earlier)

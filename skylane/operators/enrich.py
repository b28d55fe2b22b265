"""Per-flight enrichment: wall-clock times, calendar features, the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylane.functions.times import (clock, day_part, epoch_seconds, month_abbr,
                                     wall_clock, weekday_abbr)
from skylane.operators.forecasts import WEATHER_COLUMNS, weather_at_departure
from skylane.operators.ratings import MEASURE_COLUMNS, attach_ratings

TRAINING_TOLERANCE = 5500
SEARCH_TOLERANCE = 5400


def add_local_times(rows: DataFrame, departure: str = "departure_local",
                    arrival: str = "arrival_local") -> DataFrame:
    """Add epoch seconds, date and 'HH:mm' of the local departure and arrival text."""
    dep, arr = wall_clock(F.col(departure)), wall_clock(F.col(arrival))
    return rows.withColumns({
        "dep_epoch": epoch_seconds(dep), "dep_date": F.to_date(dep), "dep_clock": clock(dep),
        "arr_epoch": epoch_seconds(arr), "arr_date": F.to_date(arr), "arr_clock": clock(arr),
    })


def add_calendar_features(rows: DataFrame, departure: str = "departure_local",
                          arrival: str = "arrival_local") -> DataFrame:
    """Add English month, weekday and three-hour day part of departure and arrival."""
    dep, arr = wall_clock(F.col(departure)), wall_clock(F.col(arrival))
    return rows.withColumns({
        "dep_month": month_abbr(dep), "arr_month": month_abbr(arr),
        "dep_weekday": weekday_abbr(dep), "arr_weekday": weekday_abbr(arr),
        "dep_day_part": day_part(dep), "arr_day_part": day_part(arr),
    })


FLIGHT_COLUMNS = ["status_id", "flight_id", "departure_airport", "arrival_airport", "year",
                  "month", "day", "carrier", "flight_number", "designator", "departure_local",
                  "departure_utc", "arrival_local", "arrival_utc", "flight_type", "status",
                  "departure_gate_delay"]
TRAINING_COLUMNS = FLIGHT_COLUMNS + WEATHER_COLUMNS + MEASURE_COLUMNS


def build_training_table(flights: DataFrame, snapshots: DataFrame, ratings: DataFrame,
                         tolerance: int = TRAINING_TOLERANCE) -> DataFrame:
    """One row per flight: its fields, the weather at departure and its rating.

    Both lookups are left joins that match at most once, so the row count
    equals the flight count and a miss leaves NULLs.
    """
    timed = flights.withColumn("dep_epoch", epoch_seconds(wall_clock(F.col("departure_local"))))
    weather = weather_at_departure(timed, snapshots, tolerance)
    rated = attach_ratings(weather, ratings)
    return rated.select(*TRAINING_COLUMNS)


def training_changes(table: DataFrame, earlier: DataFrame) -> DataFrame:
    """Rows of a training table that an earlier state lacks (change 'added') or has with other weather or ratings ('changed')."""
    measures = WEATHER_COLUMNS + MEASURE_COLUMNS
    values = F.struct(*measures)
    old = earlier.select(F.col("status_id").alias("_status"), F.col("flight_id").alias("_flight"), values.alias("_old"))
    return (table.join(old, (F.col("status_id") == F.col("_status")) & F.col("flight_id").eqNullSafe(F.col("_flight")), "left")
            .withColumn("change", F.when(F.col("_status").isNull(), "added").when(~values.eqNullSafe(F.col("_old")), "changed"))
            .where("change is not null").select("change", *TRAINING_COLUMNS))

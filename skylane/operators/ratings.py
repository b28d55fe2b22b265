"""Route-rating documents: explosion, first-write-wins and latest-wins stores, join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylane.functions.keys import rating_id
from skylane.operators.common import first_per_key

# Rating fields copied from each element, as (source field, column name).
KEY_FIELDS = [("airlineFsCode", "carrier"), ("flightNumber", "flight_number"),
              ("departureAirportFsCode", "departure_airport"),
              ("arrivalAirportFsCode", "arrival_airport")]
MEASURES = [("punctual", "punctual"), ("late15", "late15"), ("late30", "late30"),
            ("late45", "late45"), ("delayMean", "delay_mean"),
            ("delayStandardDeviation", "delay_std"), ("delayMin", "delay_min"),
            ("delayMax", "delay_max"), ("allPunctualCumulative", "all_punctual_cumulative"),
            ("allPunctualStars", "all_punctual_stars"),
            ("allDelayCumulative", "all_delay_cumulative"),
            ("allDelayStars", "all_delay_stars")]
MEASURE_COLUMNS = [name for _, name in MEASURES]
RATING_COLUMNS = ["rating_id", "departure_airport", "arrival_airport", "carrier",
                  "flight_number", "fetch_id", *MEASURE_COLUMNS]


def explode_ratings(raw: DataFrame) -> DataFrame:
    """One row per ratings element with its document's fetch and array position.

    The appendix is dropped; an empty or null array gives no row.
    """
    r = F.col("r")
    return (raw.select("fetch_id", "fetched_at", F.posexplode("ratings").alias("pos", "r"))
               .select("fetch_id", "fetched_at", "pos",
                       *[r[src].alias(dst) for src, dst in KEY_FIELDS],
                       r["observations"].alias("observations"),
                       *[r[src].alias(dst) for src, dst in MEASURES]))


def _candidates(raw: DataFrame) -> DataFrame:
    return (explode_ratings(raw)
            .withColumn("rating_id", rating_id(F.col("departure_airport"),
                                               F.col("arrival_airport"),
                                               F.col("carrier"), F.col("flight_number"))))


def stored_ratings(raw: DataFrame) -> DataFrame:
    """One rating per rating_id: the earliest fetch wins, then lowest fetch_id, then position.

    Later re-fetches never change a stored rating (first write wins).
    """
    best = first_per_key(_candidates(raw).drop("observations"), ["rating_id"],
                         [F.col("fetched_at"), F.col("fetch_id"), F.col("pos")])
    return best.select(*RATING_COLUMNS)


def latest_ratings(raw: DataFrame) -> DataFrame:
    """One rating per rating_id: the latest fetch wins, then highest fetch_id, then first position."""
    best = first_per_key(_candidates(raw).drop("observations"), ["rating_id"],
                         [F.col("fetched_at"), F.col("fetch_id"), -F.col("pos")],
                         latest=True)
    return best.select(*RATING_COLUMNS)


def attach_ratings(rows: DataFrame, ratings: DataFrame,
                   on=("departure_airport", "arrival_airport", "carrier", "flight_number")
                   ) -> DataFrame:
    """Left join of rows to ratings on the four key parts, compared exactly.

    The rating key is unique, so each row matches at most once and the row
    count is kept; a miss gives NULL measures.
    """
    keys = list(on)
    right = ratings.select(*[F.col(k).alias(f"_r_{k}") for k in
                             ("departure_airport", "arrival_airport", "carrier", "flight_number")],
                           "rating_id", *MEASURE_COLUMNS)
    cond = [rows[k] == right[f"_r_{r}"] for k, r in
            zip(keys, ("departure_airport", "arrival_airport", "carrier", "flight_number"))]
    joined = rows.join(right, cond, "left")
    return joined.drop(*[f"_r_{r}" for r in
                         ("departure_airport", "arrival_airport", "carrier", "flight_number")])

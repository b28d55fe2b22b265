"""Search requests as typed: validation and cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylane.functions.keys import clean_code
from skylane.functions.times import date_of_text

WEIGHTS = ["w_price", "w_delay", "w_duration"]
_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def integer_text(col: Column) -> Column:
    """INT of text written as an optional sign and digits only; else NULL."""
    return F.when(col.rlike(_INTEGER_TEXT), col.try_cast("int"))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Clean each request and name the first rule it fails.

    Rules in order: no_date, no_weights, bad_weights, no_airports,
    same_airports, past_date (before the day it was submitted). Every column
    is filled as far as it reads, whatever the reason.
    """
    origin, destination = clean_code(F.col("origin")), clean_code(F.col("destination"))
    raw_date = F.col("departure_date")
    date = F.when(raw_date.rlike(r"^\d{8}$"), date_of_text(raw_date, "yyyyMMdd"))
    raw = [F.col(w) for w in WEIGHTS]
    ints = [integer_text(w) for w in raw]
    missing_weight = F.lit(False)
    bad_weight = F.lit(False)
    for w, i in zip(raw, ints):
        missing_weight = missing_weight | w.isNull() | (w == "")
        bad_weight = bad_weight | i.isNull()
    no_airport = (origin.isNull() | (origin == "") | destination.isNull() | (destination == ""))
    reason = (F.when(date.isNull(), "no_date")
               .when(missing_weight, "no_weights")
               .when(bad_weight, "bad_weights")
               .when(no_airport, "no_airports")
               .when(origin == destination, "same_airports")
               .when(date < F.to_date(F.col("submitted_at")), "past_date"))
    return (requests.select("request_id", origin.alias("origin"),
                            destination.alias("destination"), date.alias("departure_date"),
                            *[i.alias(w) for w, i in zip(WEIGHTS, ints)],
                            reason.alias("reason"))
                    .withColumn("valid", F.col("reason").isNull()))


def valid_requests(requests: DataFrame) -> DataFrame:
    """Only the requests that pass every rule."""
    return validate_requests(requests).filter("valid").drop("reason", "valid")

"""Route-status documents: payload checks, first-write-wins storage, flattening."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylane.functions.keys import clean_code, status_snapshot_id
from skylane.functions.times import date_of_text
from skylane.operators.common import first_per_key

# Name of the payload array of each raw document table.
PAYLOAD_FIELD = {"route_status": "flightStatuses", "route_ratings": "ratings", "forecasts": "list"}

# Operational times dropped when a status document is stored.
ESTIMATED_TIMES = ["estimatedGateDeparture", "estimatedGateArrival",
                   "estimatedRunwayDeparture", "estimatedRunwayArrival"]


def drop_empty_payloads(docs: DataFrame, field: str) -> DataFrame:
    """Documents whose payload array is non-null with at least one element."""
    return docs.filter(F.size(field) > 0)


def payload_counts(docs: DataFrame, source: str) -> DataFrame:
    """(source, fetch_id, n_elements) of the non-empty documents of one table."""
    field = PAYLOAD_FIELD[source]
    return (drop_empty_payloads(docs, field)
            .select(F.lit(source).alias("source"), "fetch_id",
                    F.size(field).alias("n_elements")))


def _request_fields(request="request"):
    req = F.col(request)
    return [
        clean_code(req["departureAirport"]["fsCode"]).alias("departure_airport"),
        clean_code(req["arrivalAirport"]["fsCode"]).alias("arrival_airport"),
        req["date"]["year"].try_cast("int").alias("year"),
        req["date"]["month"].try_cast("int").alias("month"),
        req["date"]["day"].try_cast("int").alias("day"),
        date_of_text(req["date"]["interpreted"], "yyyy-MM-dd").alias("flight_date"),
        req["hourOfDay"]["interpreted"].alias("hour_of_day"),
        req["numHours"]["interpreted"].alias("num_hours"),
    ]


def routes_without_flights(raw: DataFrame) -> DataFrame:
    """One row per fetched route-day whose status document holds no flights.

    Not de-duplicated: every empty fetch, repeats and re-fetches included.
    """
    return (raw.filter(F.coalesce(F.size("flightStatuses"), F.lit(0)) == 0)
               .select("fetch_id", *_request_fields())
               .select("fetch_id", "departure_airport", "arrival_airport",
                       "flight_date", "hour_of_day"))


def trim_flights(flights):
    """Keep the fourteen flight fields used later; drop equipment and estimates."""
    return F.transform(
        flights,
        lambda f: f.dropFields("flightEquipment").withField(
            "operationalTimes", f["operationalTimes"].dropFields(*ESTIMATED_TIMES)),
    )


# Columns of a flattened flight and where they stand in a fetched one.
FLIGHT_FIELDS = {
    "flight_id": "flightId", "carrier": "carrierFsCode", "flight_number": "flightNumber",
    "departure_local": "departureDate.dateLocal", "departure_utc": "departureDate.dateUtc",
    "arrival_local": "arrivalDate.dateLocal", "arrival_utc": "arrivalDate.dateUtc",
    "flight_type": "schedule.flightType", "status": "status",
    "departure_gate_delay": "delays.departureGateDelayMinutes",
}
# Fields that only some jobs ask for.
FURTHER_FIELDS = {"arrival_gate_delay": "delays.arrivalGateDelayMinutes"}


def status_documents(raw: DataFrame, *extra: Column) -> DataFrame:
    """Non-empty status documents: one per status_id, first fetch wins.

    The request fields are lifted to the top; of the flights only their number
    stays, and what the extra columns take of them, so that the scan and the
    shuffle carry no other flight fields. The winner is the earliest fetched_at,
    then the lowest fetch_id; exact repeats collapse in the partial aggregate.
    """
    n_flights = F.size("flightStatuses.flightId")
    docs = raw.filter(n_flights > 0).select(
        status_snapshot_id(F.col("request")).alias("status_id"), *_request_fields(),
        "fetch_id", "fetched_at", n_flights.alias("n_flights"), *extra)
    return first_per_key(docs, ["status_id"], [F.col("fetched_at"), F.col("fetch_id")])


def trimmed_documents(raw: DataFrame) -> DataFrame:
    """Status documents in stored form, each with its trimmed flights."""
    return status_documents(raw, trim_flights(F.col("flightStatuses")).alias("flights"))


STATUS_SUMMARY = ["status_id", "departure_airport", "arrival_airport", "flight_date",
                  "hour_of_day", "num_hours", "fetch_id", "fetched_at", "n_flights"]


def flatten_flights(raw: DataFrame, fields: tuple[str, ...] = tuple(FLIGHT_FIELDS)) -> DataFrame:
    """One row per flight of the first fetched documents, with the named fields of each flight.

    Airports and date parts come from the document's request, not the flight.
    A missing gate delay (or delays struct) is 0; a missing schedule gives a
    NULL flight type. Status is not filtered.
    """
    return _flight_rows(status_documents(raw, _named_fields("flightStatuses", fields)), fields)


def flatten_documents(stored: DataFrame, fields: tuple[str, ...] = tuple(FLIGHT_FIELDS)) -> DataFrame:
    """The rows of `flatten_flights` from stored documents with their trimmed flights.

    Of the nested flights the scan reads only what the named fields take.
    """
    return _flight_rows(stored.select("status_id", "departure_airport", "arrival_airport", "year", "month", "day",
                                      _named_fields("flights", fields)), fields)


def _named_fields(flights: str, fields: tuple[str, ...]) -> Column:
    paths = FLIGHT_FIELDS | FURTHER_FIELDS
    return F.arrays_zip(*(F.col(f"{flights}.{paths[name]}").alias(name) for name in fields)).alias("flights")


def _flight_rows(docs: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    rows = docs.select("status_id", "departure_airport", "arrival_airport", "year", "month", "day",
                       F.inline("flights"))
    rows = rows.fillna(0, [name for name in fields if name.endswith("_gate_delay")])
    if {"carrier", "flight_number"} <= set(fields):
        rows = rows.withColumn("designator", F.concat("carrier", "flight_number"))
    return rows

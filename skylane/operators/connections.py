"""Connection responses: the lake's current bodies, connections, leg variants, itineraries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylane.operators.common import first_per_key

OUTBOUND, INBOUND = "firstflightout", "firstflightin"


def lake_path(endpoint: Column, day: Column, origin: Column, destination: Column) -> Column:
    """endpoint/yyyyMMdd/SRCDST.json, the key of one stored response."""
    return F.concat(endpoint, F.lit("/"), F.date_format(day, "yyyyMMdd"), F.lit("/"),
                    origin, destination, F.lit(".json"))


def current_bodies(responses: DataFrame) -> DataFrame:
    """One current body per file_path (latest fetched_at), with path-derived keys.

    is_error marks a body whose error is set or whose connections are null;
    n_connections is NULL for such a body.
    """
    latest = first_per_key(responses.select("file_path", "fetched_at", "connections", "error"),
                           ["file_path"], [F.col("fetched_at")], latest=True)
    parts = F.split(F.col("file_path"), "/")
    stem = F.get(parts, 2)
    is_error = F.col("error").isNotNull() | F.col("connections").isNull()
    return latest.select(
        "file_path",
        F.get(parts, 0).alias("endpoint"),
        F.try_to_date(F.get(parts, 1), "yyyyMMdd").alias("file_date"),
        F.substring(stem, 1, 3).alias("origin"),
        F.substring(stem, 4, 3).alias("destination"),
        "fetched_at",
        is_error.alias("is_error"),
        F.when(~is_error, F.size("connections")).alias("n_connections"),
        "connections")


LAKE_COLUMNS = ["file_path", "endpoint", "file_date", "origin", "destination", "fetched_at",
                "is_error", "n_connections"]


def needed_keys(valid: DataFrame) -> DataFrame:
    """The two lake keys each valid request needs: outbound on D, inbound on D + 1."""
    both = F.array(
        F.struct(F.lit(OUTBOUND).alias("endpoint"), F.col("departure_date").alias("file_date")),
        F.struct(F.lit(INBOUND).alias("endpoint"),
                 F.date_add(F.col("departure_date"), 1).alias("file_date")))
    return (valid.select("request_id", "origin", "destination",
                         F.col("departure_date").alias("travel_date"), F.inline(both))
                 .withColumn("file_path", lake_path(F.col("endpoint"), F.col("file_date"),
                                                    F.col("origin"), F.col("destination"))))


def requested_responses(responses: DataFrame, valid: DataFrame) -> DataFrame:
    """The stored responses, of all fetch times, whose key some valid request needs.

    Taken before the current bodies are picked, so that the other bodies of the
    lake are neither sorted nor shuffled.
    """
    return responses.join(needed_keys(valid).select("file_path").distinct(), "file_path", "left_semi")


def two_day_responses(valid: DataFrame, bodies: DataFrame) -> DataFrame:
    """Per valid request, the stored non-error outbound (day D) and inbound (D + 1) bodies."""
    ok = bodies.filter(~F.col("is_error")).select(F.col("file_path").alias("_p"), "connections")
    return (needed_keys(valid)
            .join(ok, F.col("file_path") == F.col("_p"))
            .select("request_id", "endpoint", "file_path",
                    F.col("file_date").alias("response_date"), "travel_date",
                    F.concat("origin", "destination").alias("route"), "connections"))


RESPONSE_COLUMNS = ["request_id", "endpoint", "file_path", "response_date", "travel_date"]


def explode_connections(responses: DataFrame) -> DataFrame:
    """One row per connection of each request's responses.

    connection_id is SRCDST_yyyyMMdd_n with n counted from 1 in array order
    before any filter; direct means exactly one leg. The legs travel along.
    """
    c = F.col("c")
    legs = c["scheduledFlight"]
    return (responses.select("request_id", "endpoint", "travel_date", "response_date", "route",
                             F.posexplode("connections").alias("pos", "c"))
                     .select("request_id", "endpoint",
                             F.concat_ws("_", "route", F.date_format("response_date", "yyyyMMdd"),
                                         (F.col("pos") + 1).cast("string")).alias("connection_id"),
                             F.size(legs).alias("n_legs"),
                             (F.size(legs) == 1).alias("direct"),
                             F.get(legs, 0)["departureTime"].alias("first_departure"),
                             F.get(legs, 0)["arrivalAirportFsCode"].alias("first_arrival_airport"),
                             "travel_date", legs.alias("legs")))


CONNECTION_COLUMNS = ["request_id", "endpoint", "connection_id", "n_legs", "direct",
                      "first_departure", "first_arrival_airport"]


def filter_departure_day(connections: DataFrame) -> DataFrame:
    """Drop inbound trips that are direct or leave the day before or after the travel day."""
    day = F.try_to_date(F.substring("first_departure", 1, 10), "yyyy-MM-dd")
    off_day = (day == F.date_sub("travel_date", 1)) | (day == F.date_add("travel_date", 1))
    drop = (F.col("endpoint") == INBOUND) & (F.coalesce(F.col("direct"), F.lit(False))
                                             | F.coalesce(off_day, F.lit(False)))
    return connections.filter(~drop)


def filter_known_airports(connections: DataFrame, codes: DataFrame) -> DataFrame:
    """Keep connections whose first leg lands at a known airport (semi join).

    The airport list is a fixed dimension, so it is broadcast.
    """
    known = codes.select(F.col("code").alias("_code")).distinct()
    return connections.join(F.broadcast(known),
                            F.col("first_arrival_airport") == F.col("_code"), "left_semi")


def _variants(leg: Column) -> Column:
    """The leg itself (variant 0) and one variant per codeshare, minus copies of the leg."""
    own = F.struct(F.lit(0).alias("variant_no"), leg["carrierFsCode"].alias("carrier"),
                   leg["flightNumber"].alias("flight_number"))
    shares = F.transform(
        F.coalesce(leg["codeshares"], F.array()),
        lambda cs, i: F.struct((i + 1).alias("variant_no"),
                               F.coalesce(cs["carrierFsCode"], leg["carrierFsCode"]).alias("carrier"),
                               cs["flightNumber"].alias("flight_number")))
    kept = F.filter(shares, lambda v: ~(
        F.upper(v["carrier"]).eqNullSafe(F.upper(leg["carrierFsCode"]))
        & v["flight_number"].eqNullSafe(leg["flightNumber"])))
    return F.concat(F.array(own), kept)


def _with_partners(variants: Column) -> Column:
    """Each variant with the other distinct (carrier, number) pairs of the same leg, sorted."""
    pairs = F.array_distinct(F.transform(variants, lambda v: F.struct(
        v["carrier"].alias("carrier"), v["flight_number"].alias("flight_number"))))
    return F.transform(variants, lambda v: v.withField("partners", F.array_sort(F.filter(
        pairs, lambda p: ~(p["carrier"].eqNullSafe(v["carrier"])
                           & p["flight_number"].eqNullSafe(v["flight_number"]))))))


def leg_variants(connections: DataFrame) -> DataFrame:
    """Per connection of one or two legs, the variant arrays of leg 1 and leg 2.

    Everything happens inside the connection's row, so expanding codeshares
    needs no shuffle.
    """
    def leg(n):
        lg = F.get(F.col("legs"), n - 1)
        return F.struct(
            F.lit(n).alias("leg_no"),
            lg["departureAirportFsCode"].alias("departure_airport"),
            lg["arrivalAirportFsCode"].alias("arrival_airport"),
            lg["departureTime"].alias("departure_time"),
            lg["arrivalTime"].alias("arrival_time"),
            _with_partners(_variants(lg)).alias("variants"))
    return (connections.filter(F.col("n_legs").between(1, 2))
            .select("request_id", "connection_id", "direct", "n_legs",
                    leg(1).alias("leg1"),
                    F.when(F.col("n_legs") == 2, leg(2)).alias("leg2")))


VARIANT_COLUMNS = ["request_id", "connection_id", "leg_no", "variant_no", "carrier",
                   "flight_number", "departure_airport", "arrival_airport", "departure_time",
                   "arrival_time"]


def expand_leg_codeshares(connections: DataFrame, with_partners: bool = False) -> DataFrame:
    """One row per leg variant: the leg itself and one per distinct codeshare."""
    v = F.col("v")
    legs = leg_variants(connections).select(
        "request_id", "connection_id",
        F.explode(F.filter(F.array("leg1", "leg2"), lambda x: x.isNotNull())).alias("lg"))
    rows = legs.select("request_id", "connection_id", "lg.leg_no", "lg.departure_airport",
                       "lg.arrival_airport", "lg.departure_time", "lg.arrival_time",
                       F.explode("lg.variants").alias("v"))
    cols = ["request_id", "connection_id", "leg_no", v["variant_no"].alias("variant_no"),
            v["carrier"].alias("carrier"), v["flight_number"].alias("flight_number"),
            "departure_airport", "arrival_airport", "departure_time", "arrival_time"]
    if with_partners:
        cols.append(v["partners"].alias("partners"))
    return rows.select(*cols)


def combine_legs(connections: DataFrame) -> DataFrame:
    """Itineraries: every pairing of leg-1 and leg-2 variants of a connection.

    A direct connection keeps one row per leg-1 variant with NULL leg-2
    columns. The product is formed inside each connection's row (two
    explodes), bounded by the connection's own variant counts.
    """
    lv = leg_variants(connections)
    a, b = F.col("a"), F.col("b")
    return (lv.select("request_id", "connection_id", "direct", "leg1", "leg2",
                      F.explode("leg1.variants").alias("a"))
              .select("*", F.explode_outer("leg2.variants").alias("b"))
              .select("request_id", "connection_id",
                      a["variant_no"].alias("variant_1"), b["variant_no"].alias("variant_2"),
                      "direct",
                      a["carrier"].alias("carrier_1"), a["flight_number"].alias("number_1"),
                      F.col("leg1.departure_time").alias("departure_1"),
                      F.col("leg1.arrival_time").alias("arrival_1"),
                      b["carrier"].alias("carrier_2"), b["flight_number"].alias("number_2"),
                      F.col("leg2.departure_time").alias("departure_2"),
                      F.col("leg2.arrival_time").alias("arrival_2"),
                      F.col("leg1.departure_airport").alias("dep_airport_1"),
                      F.col("leg1.arrival_airport").alias("arr_airport_1"),
                      F.col("leg2.departure_airport").alias("dep_airport_2"),
                      F.col("leg2.arrival_airport").alias("arr_airport_2")))


ITINERARY_COLUMNS = ["request_id", "connection_id", "variant_1", "variant_2", "direct",
                     "carrier_1", "number_1", "departure_1", "arrival_1", "carrier_2", "number_2",
                     "departure_2", "arrival_2"]


def flatten_schedules(bodies: DataFrame) -> DataFrame:
    """One row per leg and per codeshare of every connection of the current bodies.

    A codeshare row carries its own carrier but the parent leg's flight
    number; nothing is de-duplicated.
    """
    lg, cs = F.col("lg"), F.col("cs")
    legs = (bodies.select("file_path", F.posexplode("connections").alias("ci", "c"))
                  .select("file_path", (F.col("ci") + 1).alias("connection_no"),
                          F.posexplode("c.scheduledFlight").alias("li", "lg"))
                  .select("file_path", "connection_no", (F.col("li") + 1).alias("leg_no"), "lg"))
    rows = legs.select(
        "file_path", "connection_no", "leg_no",
        F.explode(F.concat(
            F.array(F.struct(F.lit(0).alias("codeshare_no"),
                             lg["carrierFsCode"].alias("carrier"))),
            F.transform(F.coalesce(lg["codeshares"], F.array()),
                        lambda c, i: F.struct((i + 1).alias("codeshare_no"),
                                              c["carrierFsCode"].alias("carrier"))))).alias("cs"),
        lg["flightNumber"].alias("flight_number"),
        lg["departureAirportFsCode"].alias("departure_airport"),
        lg["arrivalAirportFsCode"].alias("arrival_airport"),
        lg["departureTime"].alias("departure_time"), lg["arrivalTime"].alias("arrival_time"))
    return rows.select("file_path", "connection_no", "leg_no", cs["codeshare_no"].alias("codeshare_no"),
                       cs["carrier"].alias("carrier"), "flight_number", "departure_airport",
                       "arrival_airport", "departure_time", "arrival_time")


def pending_lake_keys(valid: DataFrame, bodies: DataFrame) -> DataFrame:
    """Distinct lake keys valid requests need that are missing or hold an error body."""
    stored = bodies.select(F.col("file_path").alias("_p"), "is_error")
    keys = needed_keys(valid).select("file_path", "endpoint", "file_date", "origin",
                                     "destination").distinct()
    return (keys.join(stored, F.col("file_path") == F.col("_p"), "left")
                .filter(F.col("_p").isNull() | F.col("is_error"))
                .select("file_path", "endpoint", "file_date", "origin", "destination",
                        F.when(F.col("_p").isNull(), "missing").otherwise("error").alias("reason")))

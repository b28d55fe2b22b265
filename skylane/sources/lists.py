"""Work lists: routes, the airport universe and the forecast airport list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from skylane.functions.keys import clean_code
from skylane.operators.common import first_per_key

ROUTE_SCHEMA = StructType([StructField("origin", StringType()),
                           StructField("destination", StringType())])
COORDINATE_SCHEMA = StructType([StructField("airport", StringType()),
                                StructField("latitude", DoubleType()),
                                StructField("longitude", DoubleType())])
# 'City (CODE)': the code sits in the last pair of parentheses.
_LABEL = r"^(.*)\(([^()]*)\)[^()]*$"


def clean_routes(routes: DataFrame) -> DataFrame:
    """Routes with both codes present after trimming; codes trimmed and upper-cased.

    Repeated lines stay; no other filter applies.
    """
    o, d = clean_code(F.col("origin")), clean_code(F.col("destination"))
    return (routes.select(o.alias("origin"), d.alias("destination"))
                  .filter((F.length("origin") > 0) & (F.length("destination") > 0)))


def read_route_list(spark: SparkSession, path: str) -> DataFrame:
    """Headerless 'origin;destination' text lines, cleaned."""
    return clean_routes(spark.read.csv(path, schema=ROUTE_SCHEMA, sep=";"))


def airport_universe(labels: DataFrame, column: str = "label") -> DataFrame:
    """(label, city, code) of each 'City (CODE)' label; labels without parentheses give no row."""
    label = F.trim(F.col(column))
    return (labels.select(label.alias("label"))
                  .filter(F.col("label").rlike(_LABEL))
                  .select("label",
                          F.trim(F.regexp_extract("label", _LABEL, 1)).alias("city"),
                          F.regexp_extract("label", _LABEL, 2).alias("code")))


def read_airport_universe(spark: SparkSession, path: str) -> DataFrame:
    """One 'City (CODE)' label per text line."""
    return airport_universe(spark.read.text(path), "value")


def airport_coordinates(airports: DataFrame) -> DataFrame:
    """The forecast work list: airports with a non-empty IATA code and their coordinates."""
    code = F.trim(F.col("iata"))
    return (airports.filter(code.isNotNull() & (F.length(code) > 0))
                    .select(code.alias("airport"), "latitude", "longitude"))


def read_airport_coordinates(spark: SparkSession, path: str) -> DataFrame:
    """Headerless 'code;lat;lon' text lines."""
    return spark.read.csv(path, schema=COORDINATE_SCHEMA, sep=";")


AIRPORT_ELEMENT = ("STRUCT<fs: STRING, iata: STRING, name: STRING, city: STRING, countryCode: STRING, "
                   "latitude: DOUBLE, longitude: DOUBLE, active: BOOLEAN>")
ROUTE_ELEMENT = ("STRUCT<departureAirportFsCode: STRING, departureTime: STRING, carrierFsCode: STRING, "
                 "flightNumber: STRING, arrivalAirportFsCode: STRING, arrivalTime: STRING>")


def latest_list(files: DataFrame, kind: str, element: str) -> DataFrame:
    """position (from 1) and item of every element of the latest readable file of a kind.

    A file is readable when its whole body is one JSON object that holds an
    array named like the kind. The body is parsed as the only element of an
    array, so that text cut off or followed by more text is refused. Of equally
    recent files the highest file_id counts; no readable file gives no rows.
    """
    wrapped = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), f"ARRAY<STRUCT<{kind}: ARRAY<{element}>>>")
    lists = (files.filter(F.col("kind") == kind).select("fetched_at", "file_id", wrapped.alias("parsed"))
                  .filter(F.size("parsed") == 1)
                  .select("fetched_at", "file_id", F.col("parsed")[0][kind].alias("items"))
                  .filter(F.col("items").isNotNull()))
    latest = lists.agg(F.max_by("items", F.struct("fetched_at", "file_id")).alias("items"))
    return latest.select(F.posexplode("items").alias("_pos", "item")).select(
        (F.col("_pos") + 1).alias("position"), "item")


def airport_dimension(files: DataFrame) -> DataFrame:
    """One airport per code of the latest readable airport list, the first element of a repeated code."""
    rows = latest_list(files, "airports", AIRPORT_ELEMENT).select("position", "item.*").filter(F.col("fs").isNotNull())
    return first_per_key(rows, ["fs"], [F.col("position")]).select(
        "fs", "iata", "name", "city", F.col("countryCode").alias("country_code"), "latitude", "longitude", "active")


def route_dimension(files: DataFrame) -> DataFrame:
    """Every scheduled flight of the latest readable route list with its position there."""
    item = F.col("item")
    return latest_list(files, "routes", ROUTE_ELEMENT).select(
        "position", item["departureAirportFsCode"].alias("departure_airport"), item["departureTime"].alias("departure_time"),
        item["carrierFsCode"].alias("carrier"), item["flightNumber"].alias("flight_number"),
        item["arrivalAirportFsCode"].alias("arrival_airport"), item["arrivalTime"].alias("arrival_time"))

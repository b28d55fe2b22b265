"""Natural keys of stored documents.

Snapshot keys join airports and date parts with '-', numbers without zero
padding, so that a re-fetch of the same route, day and hour maps to the same
key and only the first write is stored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_code(col: Column) -> Column:
    """Airport or carrier code trimmed and upper-cased."""
    return F.upper(F.trim(col))


def _num(col: Column) -> Column:
    """Integer text without zero padding ('05' -> '5')."""
    return col.try_cast("int").cast("string")


def dashed(*parts: Column) -> Column:
    """Parts joined by '-'; NULL when any part is NULL."""
    out = []
    for i, part in enumerate(parts):
        if i:
            out.append(F.lit("-"))
        out.append(part)
    return F.concat(*out)


def status_snapshot_id(request: Column) -> Column:
    """DEP-ARR-y-m-d-h of a route-status request."""
    return dashed(
        clean_code(request["departureAirport"]["fsCode"]),
        clean_code(request["arrivalAirport"]["fsCode"]),
        _num(request["date"]["year"]),
        _num(request["date"]["month"]),
        _num(request["date"]["day"]),
        _num(request["hourOfDay"]["interpreted"]),
    )


def fetch_hour_parts(ts: Column) -> list[Column]:
    """Year, month, day and hour of a fetch time as unpadded text."""
    return [F.year(ts).cast("string"), F.month(ts).cast("string"),
            F.dayofmonth(ts).cast("string"), F.hour(ts).cast("string")]


def rating_snapshot_id(request: Column, fetched_at: Column) -> Column:
    """DEP-ARR-y-m-d-h of a rating document, date parts from its fetch time."""
    return dashed(
        clean_code(request["departureAirport"]["fsCode"]),
        clean_code(request["arrivalAirport"]["fsCode"]),
        *fetch_hour_parts(fetched_at),
    )


def forecast_snapshot_id(airport: Column, fetched_at: Column) -> Column:
    """AIRPORT-y-m-d-h of a forecast snapshot."""
    return dashed(clean_code(airport), *fetch_hour_parts(fetched_at))


def rating_id(dep: Column, arr: Column, carrier: Column, number: Column) -> Column:
    """DEP-ARR-CARRIER-NUMBER from the rating element, parts as stored."""
    return dashed(dep, arr, carrier, number)

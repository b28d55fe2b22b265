"""Wall-clock times.

Local times arrive as zone-free ISO text (yyyy-MM-ddTHH:mm:ss.SSS). They are
read as wall-clock values, never shifted through a time zone, and counted in
seconds since 1970-01-01T00:00 on the same wall clock so that they compare
directly with forecast slot times shifted by the airport's UTC offset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_PREFIX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}"

# English abbreviations used by the calendar features, in calendar order.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
          "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def wall_clock(text: Column) -> Column:
    """TIMESTAMP_NTZ of local ISO text; NULL when the text is not ISO."""
    return F.when(
        text.rlike(_ISO_PREFIX),
        F.to_timestamp_ntz(F.substring(text, 1, 19), F.lit("yyyy-MM-dd'T'HH:mm:ss")),
    )


def epoch_seconds(ts: Column) -> Column:
    """Seconds from 1970-01-01T00:00 to a TIMESTAMP_NTZ on the same wall clock."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def clock(ts: Column) -> Column:
    """'HH:mm' of a timestamp."""
    return F.date_format(ts, "HH:mm")


def month_abbr(ts: Column) -> Column:
    """English three-letter month of a timestamp."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTHS]), F.month(ts))


def weekday_abbr(ts: Column) -> Column:
    """English three-letter weekday of a timestamp (Mon ... Sun)."""
    return F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), F.weekday(ts) + 1)


def day_part(ts: Column) -> Column:
    """'d0' ... 'd7': the three-hour part of the day."""
    return F.concat(F.lit("d"), F.floor(F.hour(ts) / 3).cast("int").cast("string"))


def date_of_text(text: Column, fmt: str) -> Column:
    """DATE of text in the given pattern; NULL when unreadable."""
    return F.try_to_date(text, fmt)

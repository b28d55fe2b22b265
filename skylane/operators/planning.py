"""Planning status fetches: the route-day grid and the keys still to fetch."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylane.functions.keys import dashed


def route_day_grid(routes: DataFrame, as_of: date = date(2024, 7, 1), day: date | None = None,
                   until_yesterday: bool = False, hour_of_day: int = 0, num_hours: int = 24
                   ) -> DataFrame:
    """Every distinct route with every requested day, at one start hour and span.

    Days: as_of - 1 by default; the given day; or every day from it to
    as_of - 1 with until_yesterday. A span outside 1-24 hours becomes 24.
    Each route row generates its own days, so no join is needed.
    """
    last = as_of - timedelta(days=1)
    first = day or last
    end = last if (day and until_yesterday) else first
    hours = num_hours if 1 <= num_hours <= 24 else 24
    days = F.sequence(F.lit(first), F.lit(end)) if end >= first else F.array().cast("array<date>")
    grid = (routes.select("origin", "destination").distinct()
                  .select("origin", "destination", F.explode(days).alias("flight_date")))
    d = F.col("flight_date")
    return grid.select(
        dashed(F.col("origin"), F.col("destination"), F.year(d).cast("string"),
               F.month(d).cast("string"), F.dayofmonth(d).cast("string"),
               F.lit(str(hour_of_day))).alias("status_id"),
        "origin", "destination", "flight_date",
        F.lit(hour_of_day).alias("hour_of_day"), F.lit(hours).alias("num_hours"))


def pending_requests(plan: DataFrame, stored_keys: DataFrame, force: bool = False,
                     key: str = "status_id") -> DataFrame:
    """Plan rows whose key is not stored yet; every plan row when force is set."""
    if force:
        return plan
    return plan.join(stored_keys.select(key).distinct(), key, "left_anti")

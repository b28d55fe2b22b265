"""Forecast snapshots: storage with local slot times, slots, weather at departure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylane.functions.keys import clean_code, forecast_snapshot_id
from skylane.operators.common import first_per_key
from skylane.operators.status import drop_empty_payloads

SECONDS_PER_DAY = 86400
WEATHER_COLUMNS = ["temp", "humidity", "pressure", "condition", "wind_speed", "wind_deg"]


def _local_slots(list_col: Column, timezone: Column) -> Column:
    """Each slot with dt_local = dt + timezone offset (dt itself for UTC-only snapshots)."""
    return F.transform(list_col, lambda s: s.withField(
        "dt_local", s["dt"] + F.coalesce(timezone.cast("long"), F.lit(0).cast("long"))))


def forecast_snapshots(raw: DataFrame) -> DataFrame:
    """Stored snapshots: one per forecast_id (airport and fetch hour), first fetch wins.

    Every slot gains dt_local; dt_0/dt_1 are dt_local of the first and last
    slot by position and dt_0_utc/dt_1_utc their dt. Snapshots with a null
    or empty list are not stored.
    """
    docs = (drop_empty_payloads(raw, "list")
            .select(forecast_snapshot_id(F.col("airport"), F.col("fetched_at")).alias("forecast_id"),
                    clean_code(F.col("airport")).alias("airport"),
                    "fetch_id", "fetched_at",
                    _local_slots(F.col("list"), F.col("city")["timezone"]).alias("slots")))
    best = first_per_key(docs, ["forecast_id"], [F.col("fetched_at"), F.col("fetch_id")])
    first, last = F.get(F.col("slots"), 0), F.get(F.col("slots"), F.size("slots") - 1)
    return best.select("forecast_id", "airport", "fetch_id", "fetched_at",
                       F.size("slots").alias("n_slots"),
                       first["dt_local"].alias("dt_0"), last["dt_local"].alias("dt_1"),
                       first["dt"].alias("dt_0_utc"), last["dt"].alias("dt_1_utc"),
                       "slots")


SNAPSHOT_SUMMARY = ["forecast_id", "airport", "fetch_id", "n_slots",
                    "dt_0", "dt_1", "dt_0_utc", "dt_1_utc"]


def _slot_weather(s: Column) -> list[Column]:
    return [s["main"]["temp"].alias("temp"), s["main"]["humidity"].alias("humidity"),
            s["main"]["pressure"].alias("pressure"),
            F.get(s["weather"], 0)["main"].alias("condition"),
            s["wind"]["speed"].alias("wind_speed"), s["wind"]["deg"].alias("wind_deg")]


def localize_forecasts(snapshots: DataFrame) -> DataFrame:
    """One row per slot of each stored snapshot, with local time and span bounds."""
    s = F.col("s")
    return (snapshots.select("forecast_id", "airport", "dt_0", "dt_1", "dt_0_utc", "dt_1_utc",
                             F.posexplode("slots").alias("slot_no", "s"))
                     .select("forecast_id", "airport", "slot_no", s["dt"].alias("dt"),
                             s["dt_local"].alias("dt_local"), "dt_0", "dt_1",
                             "dt_0_utc", "dt_1_utc", *_slot_weather(s)))


def _with_previous_end(snapshots: DataFrame) -> DataFrame:
    """Add lo, the dt_1 of the airport's previous snapshot in order of dt_1, NULL for the first.

    Snapshots are ordered within their airport and day; the first of a day
    follows the last dt_1 of the airport's days before, found on one row per
    airport and day. So a hub airport is spread over its days.
    """
    rows = snapshots.filter(F.col("dt_1").isNotNull()).withColumn(
        "_end_day", F.floor(F.col("dt_1") / SECONDS_PER_DAY))
    in_day = Window.partitionBy("airport", "_end_day").orderBy("dt_1", "fetched_at", "fetch_id")
    days = Window.partitionBy("airport").orderBy("_end_day")
    before = (rows.groupBy("airport", "_end_day").agg(F.max("dt_1").alias("_last"))
              .select(F.col("airport").alias("_of"), F.col("_end_day").alias("_day"),
                      F.lag("_last").over(days).alias("_before")))
    return (rows.withColumn("lo", F.lag("dt_1").over(in_day))
            .join(before, F.col("airport").eqNullSafe(F.col("_of")) & (F.col("_end_day") == F.col("_day")))
            .withColumn("lo", F.coalesce("lo", "_before")).drop("_end_day", "_of", "_day", "_before"))


def weather_segments(snapshots: DataFrame, tolerance: int) -> tuple[DataFrame, DataFrame]:
    """Turn snapshots into disjoint time segments per airport, each with a fixed answer.

    For a departure at wall-clock second t the chosen snapshot is the one
    with the smallest dt_1 >= t (ties: earliest fetched_at, lowest fetch_id),
    so each snapshot owns the interval (previous dt_1, dt_1]. Inside it, the
    slot is the first by position with |dt_local - t| < tolerance; that answer
    only changes where a slot's window [dt_local - tol + 1, dt_local + tol - 1]
    opens or closes. Splitting each interval at those points gives segments
    [seg_start, seg_end] whose (snapshot, slot) is constant, so the weather
    lookup becomes one range join on airport with at most one match.

    Returns (segments, heads): the bounded segments, and per airport the
    open-ended head (-inf, head_end] that belongs to its first snapshot and
    never has a slot.
    """
    tol = int(tolerance)
    owned = (_with_previous_end(snapshots)
             .select("airport", "forecast_id", "dt_1", "fetched_at", "fetch_id", "lo",
                     F.filter(
                         F.transform("slots", lambda s, i: F.struct(
                             i.alias("slot_no"), s["dt_local"].alias("dt_local"),
                             (s["dt_local"] - tol + 1).alias("a"),
                             (s["dt_local"] + tol - 1).alias("b"),
                             *_slot_weather(s))),
                         lambda s: s["dt_local"].isNotNull() & (s["a"] <= s["b"])).alias("win"))
             .filter(F.col("lo").isNull() | (F.col("lo") < F.col("dt_1"))))
    lo, hi = F.col("lo"), F.col("dt_1")
    points = F.array_sort(F.array_distinct(F.filter(
        F.concat(F.array(lo + 1), F.transform("win", lambda s: s["a"]),
                 F.transform("win", lambda s: s["b"] + 1)),
        lambda p: p.isNotNull() & (lo.isNull() | (p >= lo + 1)) & (p <= hi))))
    cut = owned.select("airport", "forecast_id", "dt_1", "lo", "win", points.alias("points"))
    segments = (cut.select("airport", "forecast_id", "win", "dt_1", "points",
                           F.posexplode("points").alias("i", "seg_start"))
                   .select("airport", "forecast_id", "seg_start",
                           F.coalesce(F.get(F.col("points"), F.col("i") + 1) - 1,
                                      F.col("dt_1")).alias("seg_end"),
                           F.get(F.filter("win", lambda s: (s["a"] <= F.col("seg_start"))
                                          & (F.col("seg_start") <= s["b"])), 0).alias("slot")))
    heads = (cut.filter(F.col("lo").isNull())
                .select("airport", "forecast_id",
                        F.coalesce(F.array_min("points") - 1, F.col("dt_1")).alias("head_end")))
    return segments, heads


def weather_at_departure(rows: DataFrame, snapshots: DataFrame, tolerance: int,
                         airport: str = "departure_airport", t: str = "dep_epoch") -> DataFrame:
    """Attach the forecast slot at each row's airport and wall-clock second t.

    Left range join on (airport, day bucket) with the residual
    seg_start <= t <= seg_end; segments are disjoint so the row count is
    kept. Both sides are shuffled by (airport, day): a hub airport spreads
    over its days, and adaptive execution splits a hot day further. The first
    snapshots, one row per airport, are broadcast.
    Adds forecast_id, slot_dt_local and the six weather columns.
    """
    segments, heads = weather_segments(snapshots, tolerance)
    seg_days = segments.select(
        F.col("airport").alias("_w_airport"),
        F.explode(F.sequence(F.floor(F.col("seg_start") / SECONDS_PER_DAY),
                             F.floor(F.col("seg_end") / SECONDS_PER_DAY))).alias("_w_day"),
        F.col("forecast_id").alias("_w_forecast_id"), "seg_start", "seg_end", "slot")
    heads = heads.select(F.col("airport").alias("_h_airport"),
                         F.col("forecast_id").alias("_h_forecast_id"), "head_end")
    tcol = F.col(t)
    out = (rows.withColumn("_day", F.floor(tcol / SECONDS_PER_DAY))
               .join(seg_days, (F.col(airport) == F.col("_w_airport"))
                     & (F.col("_day") == F.col("_w_day"))
                     & tcol.between(F.col("seg_start"), F.col("seg_end")), "left")
               .join(F.broadcast(heads), F.col(airport) == F.col("_h_airport"), "left"))
    slot = F.col("slot")
    return (out.withColumn("forecast_id", F.coalesce(
                    F.col("_w_forecast_id"),
                    F.when(tcol <= F.col("head_end"), F.col("_h_forecast_id"))))
               .withColumn("slot_dt_local", slot["dt_local"])
               .withColumns({c: slot[c] for c in WEATHER_COLUMNS})
               .drop("_day", "_w_airport", "_w_day", "_w_forecast_id", "seg_start", "seg_end",
                     "slot", "_h_airport", "_h_forecast_id", "head_end"))


def weather_available(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per request, whether some stored snapshot of the origin reaches 22:30 on the travel day.

    The snapshot side collapses to one row per airport (its latest dt_1)
    before the join, so the join input is bounded by the number of airports.
    """
    reach = snapshots.groupBy(F.col("airport").alias("_a")).agg(F.max("dt_1").alias("_max_dt_1"))
    cutoff = (F.unix_date(F.col("departure_date")).cast("long") * SECONDS_PER_DAY
              + 22 * 3600 + 30 * 60)
    return (requests.join(reach, F.col("origin") == F.col("_a"), "left")
                    .select("request_id", "origin", "departure_date",
                            F.coalesce(F.col("_max_dt_1") >= cutoff, F.lit(False))
                             .alias("weather_available")))


def forecast_drift(snapshots: DataFrame) -> DataFrame:
    """Per lead_day, how far earlier forecasts of an airport and hour lie from the last fetched one.

    lead_day counts the whole days from a forecast's fetch to its hour. An hour is
    in the few days' snapshots before it only, so its window stays small. Values
    missing on either side are left out of their measure.
    """
    fetched = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("fetched_at"))
    first_of_hour = F.filter("slots", lambda s, i: s["dt"].isNotNull()
                             & (F.array_position(F.col("slots.dt"), s["dt"]) == i + 1))
    s = F.col("s")
    number = lambda value: F.when(~F.isnan(value), value)
    slots = (snapshots.select("airport", fetched.alias("fetched"), "fetch_id", F.explode(first_of_hour).alias("s"))
             .select("airport", "fetched", "fetch_id", s["dt"].alias("dt"),
                     F.struct(number(s["main"]["temp"]).alias("temp"), number(s["wind"]["speed"]).alias("wind"),
                              F.get(s["weather"], 0)["main"].alias("condition")).alias("own")))
    hour = Window.partitionBy("airport", "dt")
    order = F.struct("fetched", "fetch_id")
    earlier = (slots.withColumns({"final": F.max_by("own", order).over(hour), "last": F.max(order).over(hour)})
               .where(order != F.col("last")))
    change = lambda name: F.avg(F.abs(F.col(f"own.{name}") - F.col(f"final.{name}"))).alias(f"{name}_change")
    return (earlier.groupBy(F.floor((F.col("dt") - F.col("fetched")) / SECONDS_PER_DAY).cast("int").alias("lead_day"))
            .agg(F.count("*").alias("n_slots"), change("temp"), change("wind"),
                 (100 * F.avg((F.col("own.condition") != F.col("final.condition")).cast("int"))).alias("condition_changed")))

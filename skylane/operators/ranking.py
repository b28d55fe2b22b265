"""Scoring and ranking priced itineraries for every request at once.

All per-request statistics are windows partitioned by request_id, and the
rows are placed by request_id once, so the totals, the statistics, the
score and the rank share a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylane.functions.times import clock, wall_clock
from skylane.operators.ratings import attach_ratings

LATE_MINUTES = 15
UNPRICED_SCORE = 1000.0
LEG_FIELDS = ["departure_airport", "arrival_airport", "carrier", "flight_number",
              "departure_local", "arrival_local"]


def itinerary_legs(priced: DataFrame) -> DataFrame:
    """One row per leg of each priced itinerary, both legs under the same names.

    The flight number is the offer's number for that leg, as text, since
    ratings are looked up by it. Leg 2 exists only for two-leg itineraries.
    """
    def leg(n: int) -> Column:
        return F.struct(F.lit(n).alias("leg_no"),
                        F.col(f"dep_airport_{n}").alias("departure_airport"),
                        F.col(f"arr_airport_{n}").alias("arrival_airport"),
                        F.col(f"carrier_{n}").alias("carrier"),
                        F.col(f"o_number_{n}").cast("string").alias("flight_number"),
                        F.col(f"departure_{n}").alias("departure_local"),
                        F.col(f"arrival_{n}").alias("arrival_local"))
    legs = F.filter(F.array(leg(1), F.when(~F.coalesce(F.col("direct"), F.lit(False)), leg(2))),
                    lambda x: x.isNotNull())
    return (priced.select("request_id", "link", "direct",
                          F.col("o_price").alias("price"),
                          F.col("o_duration_min").alias("duration_min"),
                          F.explode(legs).alias("_leg"))
                  .select("request_id", "link", "direct", "price", "duration_min", "_leg.*"))


def rating_rule(delay_mean: Column) -> Column:
    """Late (1.0) when the rated mean delay is at least 15 minutes, else 0.0; NULL stays NULL."""
    return F.when(delay_mean >= LATE_MINUTES, 1.0).when(delay_mean < LATE_MINUTES, 0.0)


def score_legs_by_rating(legs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each leg with its rating attached and the rating rule's prediction."""
    return (attach_ratings(legs, ratings)
            .withColumn("prediction", rating_rule(F.col("delay_mean"))))


def score_all_legs_by_rating(legs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Like score_legs_by_rating, but a leg whose flight has no rating takes the mean of its route's rated flights."""
    routes = ratings.groupBy(F.col("departure_airport").alias("_from"), F.col("arrival_airport").alias("_to")).agg(
        F.avg("delay_mean").alias("_route_mean"))
    scored = score_legs_by_rating(legs, ratings).join(
        routes, (F.col("departure_airport") == F.col("_from")) & (F.col("arrival_airport") == F.col("_to")), "left")
    return (scored.withColumn("prediction", F.coalesce("prediction", rating_rule(F.col("_route_mean"))))
            .drop("_from", "_to", "_route_mean"))


def total_predicted_delay(scored_legs: DataFrame, keep_unscored: bool = False) -> DataFrame:
    """Per itinerary: 15 minutes per leg predicted late, only if every leg is scored.

    With keep_unscored, an itinerary with an unscored leg stays with a NULL
    delay instead of being dropped. The legs are placed by request_id first,
    so the later per-request windows reuse this shuffle.
    """
    complete = F.col("n_legs") == F.col("_scored")
    out = (scored_legs.repartition("request_id")
            .groupBy("request_id", "link")
            .agg(F.count(F.lit(1)).alias("n_legs"),
                 F.count("prediction").alias("_scored"),
                 F.sum("prediction").alias("_late"),
                 F.any_value("price").alias("price"),
                 F.any_value("duration_min").alias("duration_min"),
                 F.any_value("direct").alias("direct"),
                 *[F.first(F.when(F.col("leg_no") == n, F.struct(*LEG_FIELDS)), ignorenulls=True)
                    .alias(f"leg_{n}") for n in (1, 2)])
            )
    if not keep_unscored:
        out = out.filter(complete)
    return out.select("request_id", "link", "n_legs",
                      F.when(complete, F.col("_late") * LATE_MINUTES).cast("int")
                       .alias("predicted_delay"),
                      "price", "duration_min", "direct", "leg_1", "leg_2")


MEASURES = {"price": "price", "duration": "duration_min", "delay": "predicted_delay"}


def _priced(col: str) -> Column:
    return F.when(F.col("price").isNotNull(), F.col(col).cast("double"))


def request_statistics(totals: DataFrame) -> DataFrame:
    """Per request with a priced itinerary: count, mean and sample deviation of each measure."""
    aggs = [F.count("price").alias("n_priced")]
    for name, col in MEASURES.items():
        aggs += [F.avg(_priced(col)).alias(f"{name}_mean"),
                 F.stddev_samp(_priced(col)).alias(f"{name}_std")]
    return (totals.filter(F.col("price").isNotNull())
                  .groupBy("request_id").agg(*aggs))


def weighted_score(totals: DataFrame, weights: DataFrame, scale: str = "center") -> DataFrame:
    """score = (wp price' + wr delay' + wd duration') / (1 + wp + wr + wd).

    x' is x minus the request's mean over priced rows; with scale='zscore'
    it is further divided by the sample deviation (1 when that is 0 or NULL).
    NULL when the denominator is 0 or the price is NULL.
    """
    if scale not in ("center", "zscore"):
        raise ValueError("scale must be 'center' or 'zscore'")
    per_request = Window.partitionBy("request_id")
    w = weights.select(F.col("request_id").alias("_rid"), *(
        F.col(c).cast("double").alias(c) for c in ("w_price", "w_delay", "w_duration")))
    out = totals.join(w, F.col("request_id") == F.col("_rid"), "left").drop("_rid")
    terms = []
    for weight, col in (("w_price", "price"), ("w_delay", "predicted_delay"),
                        ("w_duration", "duration_min")):
        x = _priced(col)
        centred = x - F.avg(x).over(per_request)
        if scale == "zscore":
            sd = F.stddev_samp(x).over(per_request)
            centred = centred / F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd)
        terms.append(F.col(weight) * centred)
    denom = 1 + F.col("w_price") + F.col("w_delay") + F.col("w_duration")
    score = F.when((denom != 0) & F.col("price").isNotNull(),
                   (terms[0] + terms[1] + terms[2]) / denom)
    return out.withColumn("score", score)


def rank_itineraries(scored: DataFrame) -> DataFrame:
    """Rank per request: priced rows by ascending score, unpriced last with score 1000.

    Order: unpriced last, score ascending with NULL scores after the others,
    then link ascending (NULL first); ranks count from 1 without gaps. A
    request's ranks depend only on its own rows.
    """
    unpriced = F.col("price").isNull()
    ordered = Window.partitionBy("request_id").orderBy(
        unpriced.asc(), F.col("score").asc_nulls_last(), F.col("link").asc_nulls_first())
    return (scored.withColumn("score", F.when(unpriced, F.lit(UNPRICED_SCORE))
                              .otherwise(F.col("score")))
                  .withColumn("rank", F.row_number().over(ordered)))


def _text(col: Column) -> Column:
    return F.coalesce(col, F.lit(""))


def project_results(ranked: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The search result: direct flag, eight text fields per leg, price, duration, link, delay.

    Leg-2 fields are '' for a direct itinerary, and a NULL field is ''. The
    legs travel with their itinerary, so this is a projection.
    """
    def leg_fields(n: int) -> list[Column]:
        leg = F.col(f"leg_{n}")
        dep, arr = wall_clock(leg["departure_local"]), wall_clock(leg["arrival_local"])
        return [_text(c).alias(f"{name}_{n}") for name, c in (
            ("dep_airport", leg["departure_airport"]),
            ("dep_date", F.date_format(dep, "yyyy-MM-dd")),
            ("dep_clock", clock(dep)),
            ("carrier", leg["carrier"]),
            ("number", leg["flight_number"]),
            ("arr_airport", leg["arrival_airport"]),
            ("arr_date", F.date_format(arr, "yyyy-MM-dd")),
            ("arr_clock", clock(arr)))]
    return ranked.select("request_id", "rank", "direct", *leg_fields(1), *leg_fields(2),
                         _text(F.col("price").cast("decimal(12,2)").cast("string")).alias("price"),
                         "duration_min", "link", "predicted_delay", *extra)

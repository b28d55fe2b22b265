"""Search jobs: requests, the connection lake, itineraries, fares and ranking."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylane.operators import connections as cx
from skylane.operators import enrich, forecasts, models, offers, ranking, ratings, requests
from skylane.plans.ingest import build_training_table, first_ratings, flatten_flights, stored_forecasts
from skylane.session import cut_lineage, scratch_path
from skylane.sources import lists
from skylane.tables import read_table


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Each search request cleaned, with the first rule it fails."""
    return requests.validate_requests(read_table(spark, root, "search_requests"))


def _valid(spark, root):
    return requests.valid_requests(read_table(spark, root, "search_requests"))


def _bodies(spark, root):
    return cx.current_bodies(read_table(spark, root, "connection_responses"))


def latest_connection_responses(spark: SparkSession, root: str) -> DataFrame:
    """The connection lake: one current body per endpoint, date and route."""
    return _bodies(spark, root).select(*cx.LAKE_COLUMNS)


def _requested_bodies(spark, root):
    stored = read_table(spark, root, "connection_responses")
    return cx.current_bodies(cx.requested_responses(stored, _valid(spark, root)))


def _responses(spark, root):
    return cx.two_day_responses(_valid(spark, root), _requested_bodies(spark, root))


def two_day_responses(spark: SparkSession, root: str) -> DataFrame:
    """Per valid search, its stored same-day outbound and next-day inbound responses."""
    return _responses(spark, root).select(*cx.RESPONSE_COLUMNS)


def _connections(spark, root):
    return cx.explode_connections(_responses(spark, root))


def explode_connections(spark: SparkSession, root: str) -> DataFrame:
    """One row per connection of each search's two responses."""
    return _connections(spark, root).select(*cx.CONNECTION_COLUMNS)


def _day_filtered(spark, root):
    return cx.filter_departure_day(_connections(spark, root))


def filter_departure_day(spark: SparkSession, root: str) -> DataFrame:
    """Connections left after dropping off-day and direct next-day inbound trips."""
    return _day_filtered(spark, root).select(*cx.CONNECTION_COLUMNS)


def airport_universe(spark: SparkSession, root: str) -> DataFrame:
    """Airport code and city label of each 'City (CODE)' line of the airport list."""
    return lists.airport_universe(read_table(spark, root, "airports"))


def kept_connections(spark: SparkSession, root: str) -> DataFrame:
    return cx.filter_known_airports(_day_filtered(spark, root), airport_universe(spark, root))


def filter_known_airports(spark: SparkSession, root: str) -> DataFrame:
    """Connections whose first leg lands at a known airport."""
    return kept_connections(spark, root).select(*cx.CONNECTION_COLUMNS)


def expand_leg_codeshares(spark: SparkSession, root: str) -> DataFrame:
    """Each leg of the kept connections as itself plus one variant per codeshare."""
    return cx.expand_leg_codeshares(kept_connections(spark, root))


def codeshare_partners(spark: SparkSession, root: str) -> DataFrame:
    """For each leg variant, the other carrier and number pairs flying that leg."""
    return (cx.expand_leg_codeshares(kept_connections(spark, root), with_partners=True)
            .select("request_id", "connection_id", "leg_no", "variant_no", "partners"))


def itineraries(spark: SparkSession, root: str) -> DataFrame:
    return cx.combine_legs(kept_connections(spark, root))


def combine_legs(spark: SparkSession, root: str) -> DataFrame:
    """Itineraries: every pairing of a connection's leg-1 and leg-2 variants."""
    return itineraries(spark, root).select(*cx.ITINERARY_COLUMNS)


def flatten_schedules(spark: SparkSession, root: str) -> DataFrame:
    """One schedule row per leg and per codeshare of every stored connection."""
    return cx.flatten_schedules(_bodies(spark, root))


def weather_available(spark: SparkSession, root: str) -> DataFrame:
    """Per valid search, whether a forecast of the origin covers the travel day until 22:30."""
    return forecasts.weather_available(_valid(spark, root), stored_forecasts(spark, root))


def refresh_connection_lake(spark: SparkSession, root: str) -> DataFrame:
    """Lake keys that valid searches need but the lake lacks or holds as an error body."""
    return cx.pending_lake_keys(_valid(spark, root), _requested_bodies(spark, root))


# Fares and ranking -------------------------------------------------------

def _offers(spark, root):
    return read_table(spark, root, "fare_offers")


def filter_timed_offers(spark: SparkSession, root: str) -> DataFrame:
    """Fare offers that carry leg times."""
    return offers.filter_timed_offers(_offers(spark, root))


def _resolved(spark, root):
    return offers.resolve_airline_codes(offers.filter_timed_offers(_offers(spark, root)),
                                        read_table(spark, root, "airlines"))


def resolve_airline_codes(spark: SparkSession, root: str) -> DataFrame:
    """Offer flight labels with airline codes in place of names."""
    return _resolved(spark, root).select("request_id", "offer_no", "flights", "codeshares")


def _permuted(spark, root):
    return offers.permute_offer_codeshares(_resolved(spark, root))


def permute_offer_codeshares(spark: SparkSession, root: str) -> DataFrame:
    """Leg-1 and leg-2 label variants of each timed offer."""
    return _permuted(spark, root).select("request_id", "offer_no", "variant_no",
                                         "label_1", "label_2")


def normalized_offers(spark: SparkSession, root: str) -> DataFrame:
    return offers.normalize_offers(_permuted(spark, root))


def normalize_offers(spark: SparkSession, root: str) -> DataFrame:
    """Offer variants with carriers, integer numbers, padded times, minutes and prices."""
    return normalized_offers(spark, root).select(*offers.OFFER_COLUMNS)


def _matched(spark, root):
    return offers.match_offers(itineraries(spark, root), normalized_offers(spark, root))


def match_offers(spark: SparkSession, root: str) -> DataFrame:
    """Itineraries priced by offer variants of the same search, four ordered passes."""
    return offers.matched_view(_matched(spark, root))


def unpriced_itineraries(spark: SparkSession, root: str) -> DataFrame:
    """Itineraries of valid searches that no fare offer priced, each with the reason."""
    return offers.unpriced_itineraries(cut_lineage(itineraries(spark, root)), cut_lineage(normalized_offers(spark, root)),
                                       _offers(spark, root))


def _deduped(spark, root):
    return offers.dedupe_by_link(_matched(spark, root))


def dedupe_by_link(spark: SparkSession, root: str) -> DataFrame:
    """One priced itinerary per booking link of each search."""
    return offers.deduped_view(_deduped(spark, root))


def _legs(spark, root):
    return ranking.itinerary_legs(_deduped(spark, root))


def itinerary_legs(spark: SparkSession, root: str) -> DataFrame:
    """Each priced itinerary's legs under the same column names."""
    return _legs(spark, root).select("request_id", "link", "leg_no", "departure_airport",
                                     "arrival_airport", "carrier", "flight_number",
                                     "departure_local", "arrival_local")


def _totals(spark, root):
    return ranking.total_predicted_delay(ranking.score_legs_by_rating(_legs(spark, root), first_ratings(spark, root)))


def total_predicted_delay(spark: SparkSession, root: str) -> DataFrame:
    """Predicted delay of each priced itinerary by the rating rule."""
    return _totals(spark, root).select("request_id", "link", "n_legs", "predicted_delay")


def request_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per search, mean and sample deviation of price, duration and delay."""
    return ranking.request_statistics(_totals(spark, root))


def _scored(spark, root, scale="center"):
    return ranking.weighted_score(_totals(spark, root), _valid(spark, root), scale)


def weighted_score(spark: SparkSession, root: str, scale: str = "center") -> DataFrame:
    """Each priced itinerary scored by the traveller's weights."""
    return _scored(spark, root, scale).select("request_id", "link", "price", "duration_min",
                                              "predicted_delay", "score")


def _ranked(spark, root):
    return ranking.rank_itineraries(_scored(spark, root))


def rank_itineraries(spark: SparkSession, root: str) -> DataFrame:
    """Every priced itinerary of each search ranked by ascending score."""
    return _ranked(spark, root).select("request_id", "link", "score", "rank")


def project_results(spark: SparkSession, root: str) -> DataFrame:
    """Ranked itineraries as the search result rows."""
    return ranking.project_results(_ranked(spark, root))


def search_itineraries(spark: SparkSession, root: str, scale: str = "center") -> DataFrame:
    """For every valid search, its priced itineraries ranked by the traveller's weights,
    each with the predicted delay, price, duration, score and legs.

    Legs are rated by their route's own documents, where these lack the flight
    by the sweeps over all routes, and else by the mean of the route's rated
    flights. An itinerary with a leg on a route without ratings stays in the result with a NULL predicted delay and score, ranked
    after the scored ones. `search_with_saved_models` predicts with trained models instead.
    """
    own = ratings.stored_ratings(read_table(spark, root, "route_ratings"))
    swept = ratings.stored_ratings(read_table(spark, root, "rating_sweeps"))
    rated = own.unionByName(swept.join(own.select("rating_id"), "rating_id", "left_anti"))
    totals = ranking.total_predicted_delay(ranking.score_all_legs_by_rating(_legs(spark, root), rated), keep_unscored=True)
    ranked = ranking.rank_itineraries(ranking.weighted_score(totals, _valid(spark, root), scale))
    return ranking.project_results(ranked, extra=("score",))


def scoring_legs(spark: SparkSession, root: str) -> DataFrame:
    """Priced itinerary legs with departure weather (5400 s) and rating by the offer's number."""
    legs = enrich.add_local_times(_legs(spark, root))
    weather = forecasts.weather_at_departure(legs, stored_forecasts(spark, root),
                                             enrich.SEARCH_TOLERANCE)
    return ratings.attach_ratings(weather, first_ratings(spark, root))


def score_legs(spark: SparkSession, root: str, algorithm: str = "naive_bayes") -> DataFrame:
    """Each priced leg's predicted delay class, by the with- or without-weather bundle
    its search's weather availability picks; both bundles are trained here."""
    from skylane.plans.training import fit_weather_bundles
    bundles = fit_weather_bundles(build_training_table(spark, root), algorithm)
    flags = forecasts.weather_available(_valid(spark, root), stored_forecasts(spark, root))
    return models.score_with_bundles(scoring_legs(spark, root), flags, bundles)


def _swept(spark, root):
    """Stored ratings and forecast snapshots of the sweeps, which cover every route and airport."""
    return (cut_lineage(ratings.stored_ratings(read_table(spark, root, "rating_sweeps"))),
            cut_lineage(forecasts.forecast_snapshots(read_table(spark, root, "forecast_sweeps"))))


def train_search_models(spark: SparkSession, root: str, folder: str, algorithm: str = "gbt",
                        run_date: date | None = None) -> None:
    """Train the with-weather and the without-weather bundle on all flights and save them below folder/models."""
    from skylane.plans.training import train_and_evaluate
    rated, snapshots = _swept(spark, root)
    flights = cut_lineage(enrich.build_training_table(flatten_flights(spark, root), snapshots, rated))
    for weather in (True, False):
        train_and_evaluate(flights, f"{folder}/models", f"{folder}/run_log", algorithm, weather, run_date=run_date)


def search_with_saved_models(spark: SparkSession, root: str, folder: str, algorithm: str | None = None) -> DataFrame:
    """Each valid search's priced itineraries, ranked with delays that the newest saved bundles predict.

    Nothing is trained here: folder/models holds what `train_search_models` or
    other training runs saved. An itinerary with a leg that its model cannot
    score gives no row.
    """
    bundles = {weather: models.newest_bundle(spark, f"{folder}/models", weather, algorithm) for weather in (True, False)}
    rated, snapshots = _swept(spark, root)
    legs = cut_lineage(_legs(spark, root))
    described = ratings.attach_ratings(
        forecasts.weather_at_departure(enrich.add_local_times(legs), snapshots, enrich.SEARCH_TOLERANCE), rated)
    flags = cut_lineage(forecasts.weather_available(_valid(spark, root), snapshots))
    scored = cut_lineage(models.score_with_bundles(described, flags, bundles)).select(
        F.col("request_id").alias("_rid"), F.col("link").alias("_link"), F.col("leg_no").alias("_leg"), "prediction")
    totals = ranking.total_predicted_delay(legs.join(
        scored, (F.col("request_id") == F.col("_rid")) & F.col("link").eqNullSafe(F.col("_link"))
        & (F.col("leg_no") == F.col("_leg"))))
    ranked = ranking.rank_itineraries(ranking.weighted_score(totals, _valid(spark, root)))
    return ranked.join(flags.select("request_id", F.col("weather_available").alias("weather_model")), "request_id").select(
        "request_id", "link", "rank", "weather_model", F.col("n_legs").cast("int").alias("n_legs"), "price",
        "duration_min", "predicted_delay", "score")


def score_search_with_models(spark: SparkSession, root: str, algorithm: str = "gbt") -> DataFrame:
    """Train and save both bundles, then rank all searches with the saved ones."""
    folder = scratch_path(spark, "search-models")
    train_search_models(spark, root, folder, algorithm)
    return search_with_saved_models(spark, root, folder)


def search_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """How far every search got, from rejected input to ranked results, with the counts on the way."""
    found = cut_lineage(itineraries(spark, root))
    matched = cut_lineage(offers.match_offers(found, normalized_offers(spark, root)))
    legs = ranking.itinerary_legs(offers.dedupe_by_link(matched))
    rated = ratings.stored_ratings(read_table(spark, root, "rating_sweeps"))
    totals = ranking.total_predicted_delay(ranking.score_legs_by_rating(legs, rated))

    def counted(rows: DataFrame, name: str, *more) -> DataFrame:
        return rows.groupBy("request_id").agg(F.count(F.lit(1)).alias(name), *more)

    out = validate_requests(spark, root).select("request_id", F.col("reason").alias("invalid_reason"))
    # every itinerary with a predicted delay is ranked, so the totals give the ranked rows
    for rows in (counted(_responses(spark, root), "_responses"), counted(found, "n_itineraries"),
                 counted(_offers(spark, root), "n_offers"), counted(matched, "_matched"),
                 counted(totals, "n_ranked", F.count("price").alias("_priced"))):
        out = out.join(rows, "request_id", "left")
    none = lambda c: F.coalesce(F.col(c), F.lit(0)) == 0
    outcome = F.when(F.col("invalid_reason").isNotNull(), "invalid")
    for column, name in (("_responses", "no_response"), ("n_itineraries", "no_itinerary"), ("n_offers", "no_offer"),
                         ("_matched", "no_match"), ("n_ranked", "unrated"), ("_priced", "unpriced")):
        outcome = outcome.when(none(column), name)
    return out.select("request_id", outcome.otherwise("ranked").alias("outcome"), "invalid_reason",
                      *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_itineraries", "n_offers", "n_ranked")))

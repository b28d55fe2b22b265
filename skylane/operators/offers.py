"""Fare offers: timed offers, airline codes, codeshare permutations, normalisation,
four-pass matching to itineraries and one row per booking link."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylane.functions.times import clock, wall_clock
from skylane.operators.common import first_per_key
from skylane.operators.requests import integer_text

# Letters that make up an airline name in a flight label: ASCII and Latin-1 letters.
NAME_LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
UNKNOWN_AIRLINE = "XXX"
TIME_FIELDS = ["dep_time_1", "arr_time_1", "dep_time_2", "arr_time_2"]


def filter_timed_offers(offers: DataFrame) -> DataFrame:
    """Offers with at least one leg time; banners and trips of three or more legs go."""
    return offers.filter(F.coalesce(*[F.col(c) for c in TIME_FIELDS]).isNotNull())


def airline_dictionary(airlines: DataFrame) -> DataFrame:
    """One row holding the map airline name -> code; the highest entry_no wins a shared name.

    The airline dictionary is a fixed dimension, so the single map row is
    broadcast to every offer partition and labels are resolved in place.
    """
    per_name = (airlines.filter(F.col("name").isNotNull())
                .groupBy("name").agg(F.max_by("iata", "entry_no").alias("code")))
    return per_name.agg(F.map_from_entries(F.collect_list(F.struct("name", "code")))
                        .alias("_airline_codes"))


def resolve_airline_codes(offers: DataFrame, airlines: DataFrame) -> DataFrame:
    """Replace the airline name of each flight label by its code; trim codeshare labels.

    The name is the label's letter runs joined by single spaces and the
    number its first digit run; an unknown name or NULL code gives 'XXX'.
    """
    codes = F.col("_airline_codes")

    def relabel(label: Column) -> Column:
        name = F.array_join(F.regexp_extract_all(label, F.lit(NAME_LETTERS), 0), " ")
        number = F.regexp_extract(label, "[0-9]+", 0)
        code = F.coalesce(F.try_element_at(codes, name), F.lit(UNKNOWN_AIRLINE))
        return F.when(label.isNotNull(), F.concat(code, F.lit(" "), number))

    return (offers.crossJoin(F.broadcast(airline_dictionary(airlines)))
                  .withColumn("flights", F.transform("flights", relabel))
                  .withColumn("codeshares", F.transform("codeshares", lambda c: F.trim(c)))
                  .drop("_airline_codes"))


def permute_offer_codeshares(offers: DataFrame) -> DataFrame:
    """Leg-1 / leg-2 label variants of each offer.

    No codeshares, or one flight and one codeshare: one variant with the
    offer's own flights. Otherwise every ordered pair (i, j), i != j, of
    flights followed by codeshares: n items give n(n - 1) variants, counted
    by i then j. The pairs are built inside the offer's row.
    """
    items = F.concat("flights", "codeshares")
    n = F.size(items)
    n_fl, n_cs = F.size("flights"), F.size("codeshares")
    own = F.array(F.struct(F.get(F.col("flights"), 0).alias("label_1"),
                           F.get(F.col("flights"), 1).alias("label_2")))
    idx = F.sequence(F.lit(0), n - 1)
    pairs = F.flatten(F.transform(idx, lambda i: F.transform(
        F.filter(idx, lambda j: j != i),
        lambda j: F.struct(F.get(items, i).alias("label_1"), F.get(items, j).alias("label_2")))))
    variants = (F.when((n_cs == 0) | ((n_fl == 1) & (n_cs == 1)), own)
                 .when(n >= 2, pairs)
                 .otherwise(F.array().cast("array<struct<label_1:string,label_2:string>>")))
    return (offers.select("*", F.posexplode(variants).alias("variant_no", "_v"))
                  .withColumn("label_1", F.col("_v.label_1"))
                  .withColumn("label_2", F.col("_v.label_2"))
                  .drop("_v"))


def _duration_minutes(text: Column) -> Column:
    hours = F.regexp_extract(text, r"(\d+)\s*h", 1)
    minutes = F.regexp_extract(text, r"(\d+)\s*m", 1)
    def as_int(part: Column) -> Column:
        return F.when(part == "", 0).otherwise(part.try_cast("int"))

    return F.when(text.isNotNull(), as_int(hours) * 60 + as_int(minutes))


def _pad_clock(text: Column) -> Column:
    return F.when(text.rlike(r"^\d:\d\d$"), F.concat(F.lit("0"), text)).otherwise(text)


def normalize_offers(variants: DataFrame) -> DataFrame:
    """Carrier and integer number of each label, 'HH:mm' times, minutes and price.

    The price keeps '.' as the decimal point and is rounded to cents; text
    that is not a number (such as 'Info') gives NULL.
    """
    def code(label):
        return F.get(F.split(label, " "), 0)

    def number(label):
        return integer_text(F.get(F.split(label, " "), 1))

    return variants.select(
        "request_id", "offer_no", "variant_no",
        code(F.col("label_1")).alias("code_1"), number(F.col("label_1")).alias("number_1"),
        code(F.col("label_2")).alias("code_2"), number(F.col("label_2")).alias("number_2"),
        _pad_clock(F.col("dep_time_1")).alias("dep_1"), _pad_clock(F.col("arr_time_1")).alias("arr_1"),
        _pad_clock(F.col("dep_time_2")).alias("dep_2"), _pad_clock(F.col("arr_time_2")).alias("arr_2"),
        _duration_minutes(F.col("duration")).alias("duration_min"),
        F.trim(F.col("price")).try_cast("decimal(12,2)").alias("price"),
        "link")


OFFER_COLUMNS = ["request_id", "offer_no", "variant_no", "code_1", "number_1", "code_2",
                 "number_2", "dep_1", "arr_1", "dep_2", "arr_2", "duration_min", "price", "link"]


def itinerary_pass(itin: DataFrame) -> DataFrame:
    """Clock times, integer numbers and the matching pass of each itinerary."""
    n1, n2 = integer_text(F.col("number_1")), integer_text(F.col("number_2"))
    direct = F.coalesce(F.col("direct"), F.lit(False))
    return itin.withColumns({
        "clk_dep_1": clock(wall_clock(F.col("departure_1"))),
        "clk_arr_1": clock(wall_clock(F.col("arrival_1"))),
        "clk_dep_2": clock(wall_clock(F.col("departure_2"))),
        "clk_arr_2": clock(wall_clock(F.col("arrival_2"))),
        "int_1": n1, "int_2": n2,
        "pass": F.when(~direct & n1.isNotNull() & n2.isNotNull(), 1)
                 .when(~direct, 2)
                 .when(n1.isNotNull(), 3)
                 .otherwise(4),
    })


def match_offers(itineraries: DataFrame, offers: DataFrame) -> DataFrame:
    """Price itineraries with offer variants of the same request in four ordered passes.

    One null-safe equi-join on request, both carriers and all four clocks,
    with each pass's number rule as a residual; an offer variant then keeps
    only the itineraries of its lowest matching pass. This equals running
    the passes one after another and removing matched offer variants.
    Itinerary columns travel along for the later steps.
    """
    it = itinerary_pass(itineraries)
    of = offers.select(*[F.col(c).alias(f"o_{c}") for c in OFFER_COLUMNS])
    keys = [("request_id", "o_request_id"), ("carrier_1", "o_code_1"),
            ("carrier_2", "o_code_2"), ("clk_dep_1", "o_dep_1"), ("clk_arr_1", "o_arr_1"),
            ("clk_dep_2", "o_dep_2"), ("clk_arr_2", "o_arr_2")]
    cond = F.col("request_id") == F.col("o_request_id")
    for a, b in keys[1:]:
        cond = cond & F.col(a).eqNullSafe(F.col(b))
    p, i1, i2 = F.col("pass"), F.col("int_1"), F.col("int_2")
    o1, o2 = F.col("o_number_1"), F.col("o_number_2")
    numbers = (((p == 1) & (i1 == o1) & (i2 == o2)) | (p == 2)
               | ((p == 3) & i1.eqNullSafe(o1) & i2.eqNullSafe(o2))
               | ((p == 4) & i2.eqNullSafe(o2)))
    joined = it.join(of, cond & numbers)
    per_offer = Window.partitionBy("request_id", "o_offer_no", "o_variant_no")
    return (joined.withColumn("_min_pass", F.min("pass").over(per_offer))
                  .filter(F.col("pass") == F.col("_min_pass"))
                  .drop("_min_pass"))


MATCH_COLUMNS = ["request_id", "connection_id", "variant_1", "variant_2", "offer_no",
                 "offer_variant_no", "pass", "number_1", "number_2", "price", "duration_min",
                 "link"]


def matched_view(matched: DataFrame) -> DataFrame:
    """The matched pairs under their published names (offer numbers, not the itinerary's)."""
    return matched.select("request_id", "connection_id", "variant_1", "variant_2",
                          F.col("o_offer_no").alias("offer_no"),
                          F.col("o_variant_no").alias("offer_variant_no"), "pass",
                          F.col("o_number_1").alias("number_1"),
                          F.col("o_number_2").alias("number_2"),
                          F.col("o_price").alias("price"),
                          F.col("o_duration_min").alias("duration_min"),
                          F.col("o_link").alias("link"))


# Preference of passes when one booking link was matched more than once.
PASS_PRIORITY = {4: 0, 3: 1, 1: 2, 2: 3}


def dedupe_by_link(matched: DataFrame) -> DataFrame:
    """One priced itinerary per (request, link), preferring passes 4, 3, 1, then 2.

    Ties go to the lowest offer, offer variant, connection and variants.
    NULL links form one group. A partial min_by aggregate, so repeats of a
    link collapse before the shuffle.
    """
    prio = F.coalesce(*[F.when(F.col("pass") == k, v) for k, v in PASS_PRIORITY.items()])
    keyed = matched.withColumn("link", F.col("o_link"))
    return first_per_key(keyed, ["request_id", "link"],
                         [prio, F.col("o_offer_no"), F.col("o_variant_no"),
                          F.col("connection_id"), F.col("variant_1"), F.col("variant_2")])


DEDUPE_COLUMNS = ["request_id", "link", "connection_id", "variant_1", "variant_2", "offer_no",
                  "offer_variant_no", "pass", "number_1", "number_2", "price", "duration_min"]


def deduped_view(deduped: DataFrame) -> DataFrame:
    return matched_view(deduped.drop("o_link").withColumn("o_link", F.col("link"))).select(
        *DEDUPE_COLUMNS)


def unpriced_itineraries(itineraries: DataFrame, variants: DataFrame, offers: DataFrame) -> DataFrame:
    """Itineraries that no offer priced, each with the first thing that failed.

    variants are normalised; offers are all that were fetched, timed or not. The
    variants of a request with the same four clock times are put into one row,
    so each itinerary meets one row and is judged there.
    """
    matched = (match_offers(itineraries, variants).groupBy("request_id", "connection_id", "variant_1", "variant_2")
               .agg(F.max(F.col("o_price").isNotNull()).alias("priced"))
               .select(*(F.col(c).alias(f"m_{c}") for c in ("request_id", "connection_id", "variant_1", "variant_2")), "priced"))
    clocks = ["dep_1", "arr_1", "dep_2", "arr_2"]
    timed = (variants.groupBy(F.col("request_id").alias("o_request_id"), *clocks)
             .agg(F.collect_set(F.struct("code_1", "code_2", "number_1", "number_2")).alias("alike")))
    fetched = offers.select(F.col("request_id").alias("f_request_id")).distinct()
    it = itinerary_pass(itineraries)
    same_time, same_trip = F.col("request_id") == F.col("o_request_id"), F.col("request_id") == F.col("m_request_id")
    for c in clocks:
        same_time = same_time & F.col(f"clk_{c}").eqNullSafe(F.col(c))
    for c in ("connection_id", "variant_1", "variant_2"):
        same_trip = same_trip & F.col(c).eqNullSafe(F.col(f"m_{c}"))
    carriers = F.filter("alike", lambda o: o["code_1"].eqNullSafe(F.col("carrier_1")) & o["code_2"].eqNullSafe(F.col("carrier_2")))
    # the numbers each pass compares; passes 1 and 3 have the first, pass 2 compares none
    first, second = F.col("pass").isin(1, 3), F.col("pass") != 2
    numbers = F.exists(carriers, lambda o: (~first | o["number_1"].eqNullSafe(F.col("int_1")))
                       & (~second | o["number_2"].eqNullSafe(F.col("int_2"))))
    reason = (F.when(F.col("f_request_id").isNull(), "no_offer_file").when(F.col("alike").isNull(), "no_time_match")
              .when(F.size(carriers) == 0, "carrier_mismatch").when(~numbers, "number_mismatch")
              .when(F.col("priced").isNull(), "offer_taken").otherwise("no_price"))
    return (it.join(matched, same_trip, "left").where(~F.coalesce("priced", F.lit(False)))
            .join(timed, same_time, "left").join(fetched, F.col("request_id") == F.col("f_request_id"), "left")
            .select("request_id", "connection_id", "variant_1", "variant_2", reason.alias("reason")))

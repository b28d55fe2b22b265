"""Fare data at the edges: saved result pages and the ';' offer files of fare lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylane.operators.common import first_per_key

# Markup of one result card on a saved fare page.
CARD_OPEN = '<section class="fare-card">'
CARD_CLOSE = "</section>"
BOOKING_SITE = "https://fares.example.test"

# Fields of one offer line in a fare file, after its leading index.
OFFER_FILE_FIELDS = ["dep_airport", "arr_airport", "duration", "stops", "codeshares", "price",
                     "layover", "dep_time_1", "arr_time_1", "dep_time_2", "arr_time_2", "link",
                     "code_1", "number_1", "code_2", "number_2"]
OUTCOMES = {"csv": "ok", "noflights": "noflights", "noconnex": "noconnex", "error": "error"}


def _spans(card: Column, cls: str) -> Column:
    return F.regexp_extract_all(card, F.lit(f'(?s)<span class="{cls}">(.*?)</span>'), 1)


def extract_offers(pages: DataFrame) -> DataFrame:
    """One offer per result card of each saved page, fields taken from the card's markup.

    Leg times are NULL unless the card has exactly one or two time blocks;
    a relative booking link is made absolute. Text is kept as written.
    """
    cards = F.slice(F.split(F.col("html"), CARD_OPEN, -1), 2, 1 << 30)
    rows = pages.select("page_id", "request_id", F.posexplode(cards).alias("offer_no", "raw"))
    card = F.substring_index(F.col("raw"), CARD_CLOSE, 1)
    times = F.transform(F.regexp_extract_all(card, F.lit('(?s)<div class="times">(.*?)</div>'), 1),
                        lambda d: F.regexp_extract_all(d, F.lit("(?s)<b>(.*?)</b>"), 1))
    n_times = F.size(times)

    def leg_time(leg: int, k: int) -> Column:
        ok = (n_times == 1) | (n_times == 2) if leg == 1 else (n_times == 2)
        return F.when(ok, F.get(F.get(times, leg - 1), k))
    href = F.get(F.regexp_extract_all(card, F.lit('<a class="book" href="([^"]*)"'), 1), 0)
    ap = _spans(card, "ap")
    return rows.select(
        "page_id", "request_id", "offer_no",
        F.get(ap, 0).alias("dep_airport"), F.get(ap, 1).alias("arr_airport"),
        F.get(_spans(card, "dur"), 0).alias("duration"),
        F.get(_spans(card, "stops"), 0).alias("stops"),
        _spans(card, "carrier").alias("flights"), _spans(card, "alt").alias("codeshares"),
        F.substring_index(F.get(_spans(card, "price"), 0), " &euro;", 1).alias("price"),
        F.get(_spans(card, "via"), 0).alias("layover"),
        leg_time(1, 0).alias("dep_time_1"), leg_time(1, 1).alias("arr_time_1"),
        leg_time(2, 0).alias("dep_time_2"), leg_time(2, 1).alias("arr_time_2"),
        F.when(href.startswith("/"), F.concat(F.lit(BOOKING_SITE), href)).alias("link"))


def fare_file_keys(files: DataFrame) -> DataFrame:
    """Route, travel date, request id and lookup status parsed from each file name."""
    name = F.col("file_name")
    stem_ext = r"^([^_]*)_(\d{8})_(\d+)\.([A-Za-z]+)$"
    ext = F.regexp_extract(name, stem_ext, 4)
    status = F.coalesce(*[F.when(ext == k, F.lit(v)) for k, v in OUTCOMES.items()])
    return files.withColumns({
        "route": F.substring(F.regexp_extract(name, stem_ext, 1), 1, 6),
        "travel_date": F.try_to_date(F.regexp_extract(name, stem_ext, 2), "yyyyMMdd"),
        "request_id": F.regexp_extract(name, stem_ext, 3).try_cast("bigint"),
        "status": status})


def earliest_landing(files: DataFrame) -> DataFrame:
    """One row per file name: its earliest landing."""
    return first_per_key(files.select("file_name", "landed_at", "body"), ["file_name"],
                         [F.col("landed_at")])


def parse_fare_files(files: DataFrame) -> DataFrame:
    """Offer rows of the successful ('.csv') fare files, one per non-empty line after the header.

    The token null and an empty field give NULL; other text is kept as is.
    """
    ok = fare_file_keys(earliest_landing(files.filter(F.col("file_name").endswith(".csv"))))
    lines = ok.select("file_name", "request_id",
                      F.posexplode(F.split(F.col("body"), "\r?\n")).alias("line_no", "line"))
    parts = F.split(F.col("line"), ";", -1)

    def field(i: int) -> Column:
        v = F.get(parts, i)
        return F.when((v != "null") & (v != ""), v)
    return (lines.filter((F.col("line_no") > 0) & (F.length(F.trim("line")) > 0))
                 .select("file_name", "request_id", F.col("line_no").cast("int"),
                         *[field(i + 1).alias(c) for i, c in enumerate(OFFER_FILE_FIELDS)]))

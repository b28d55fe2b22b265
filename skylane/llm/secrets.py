"""Secrets in texts: known forms by pattern, and unknown ones as strings that look random.

Everything is a DataFrame plan of built-in functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylane.session import cut_lineage
from skylane.tables import read_table

#: Kind, pattern, number of the group whose length counts, and its least length.
KNOWN_FORMS = (
    ("assign", r"""(?=[PpSsTtAa])(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]{16,}+", 0, 20),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{24,}+", 0, 24),
)
RANDOM = "random"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}"
#: What a string may be written in, the narrowest first: pattern and symbols in order of value.
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ENCODINGS = (
    (r"^[0-9a-f]+$", DIGITS + "abcdef"), (r"^[0-9A-F]+$", DIGITS + "ABCDEF"), (r"^[A-Z2-7]+$", UPPER + "234567"),
    (r"^[a-z0-9]+$", DIGITS + LOWER), (r"^[A-Za-z0-9]+$", UPPER + LOWER + DIGITS), (r"^", UPPER + LOWER + DIGITS + "+/-_"))
#: Chance that two, and three, letters of ordinary English text are the same.
SAME_TWO, SAME_THREE = 0.0655, 0.0054
#: A string with runs or a serial correlation further from those of random ones, in standard errors, is no secret.
ORDERLY = 2.6
FALSE_SHARE = 0.05
#: Lower ends of the length classes in which the share of false finds is held.
LENGTH_CLASSES = (20, 28, 40, 64, 128)
STEPS = 10

_MARK, _OTHER = "\x01", "\x02"


def places(text: Column, pattern: str, group: int = 0) -> Column:
    """start, end (code points, end excluded) and the counted group of all matches, leftmost first, without overlaps.

    One pass puts marks around each match; the lengths of the pieces between
    marks then tell the places. No pattern may match the mark or its stand-in.
    """
    marked = F.regexp_replace(F.replace(text, F.lit(_MARK), F.lit(_OTHER)), pattern, f"{_MARK}$0{_MARK}${group}{_MARK}")
    nothing = F.array().cast("array<struct<start: long, end: long, counted: string>>")
    start = F.struct(*(F.lit(0).cast("long").alias(x) for x in ("turn", "first", "at")), nothing.alias("found"))

    def add(done: Column, piece: Column) -> Column:  # pieces are in turn: text between matches, a match, its group
        counted = done["turn"] == 2
        place = F.struct(done["first"].alias("start"), done["at"].alias("end"), piece.alias("counted"))
        return F.struct(
            ((done["turn"] + 1) % 3).alias("turn"), F.when(counted, done["first"]).otherwise(done["at"]).alias("first"),
            (done["at"] + F.when(counted, 0).otherwise(F.length(piece))).alias("at"),
            F.when(counted, F.array_append(done["found"], place)).otherwise(done["found"]).alias("found"))

    return F.aggregate(F.split(marked, _MARK, -1), start, add, lambda done: done["found"])


def known_spans(text: Column) -> Column:
    """start, order of the kind, end and kind of everything that has a known form, sorted."""
    def found(order: int, kind: str, pattern: str, group: int, least: int) -> Column:
        long = F.filter(places(text, pattern, group), lambda p: F.length(p["counted"]) >= least)
        return F.transform(long, lambda p: F.struct(
            p["start"].alias("start"), F.lit(order).alias("order"), p["end"].alias("end"), F.lit(kind).alias("kind")))

    return F.array_sort(F.concat(*(found(order, *form) for order, form in enumerate(KNOWN_FORMS))))


def measured(candidates: Column) -> Column:
    """start, end, length class and `evenness` of the candidates that are not orderly.

    A string's encoding is the narrowest that has all its symbols. Three tests follow:

    - Uniformity: the chi-squared statistic grows with the number of pairs of
      equal symbols. evenness is how many standard errors this number lies
      above the one expected of ordinary text of the same length.
    - Runs above and below the middle of the alphabet, and the serial
      correlation of neighbours, against those of random strings: keyboard rows,
      counters and alternating patterns are even but fail here.
    """
    def coded(place: Column) -> Column:
        body = F.rtrim(place["counted"], F.lit("="))
        symbols = F.lit(ENCODINGS[-1][1])
        for pattern, alphabet in reversed(ENCODINGS[:-1]):
            symbols = F.when(body.rlike(pattern), F.lit(alphabet)).otherwise(symbols)
        return F.struct(place["start"].alias("start"), place["end"].alias("end"), body.alias("body"), symbols.alias("symbols"))

    def counted(c: Column) -> Column:
        own = lambda symbol: F.length(c["body"]) - F.length(F.replace(c["body"], symbol, F.lit("")))
        letters = F.split(c["body"], "")
        return F.struct(
            c["start"].alias("start"), c["end"].alias("end"), F.length(c["body"]).cast("double").alias("n"),
            F.length(c["symbols"]).cast("double").alias("k"),
            F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda s, x: s + own(x) * (own(x) - 1) / 2).alias("pairs"),
            F.transform(letters, lambda x: F.position(x, c["symbols"]) - (F.length(c["symbols"]) + 1) / 2).alias("values"))

    def summed(c: Column) -> Column:
        values = c["values"]
        total = lambda array: F.aggregate(array, F.lit(0.0), lambda s, x: s + x)
        neighbours = lambda f: F.zip_with(F.slice(values, F.lit(1), F.size(values) - 1), F.slice(values, F.lit(2), F.size(values)), f)
        return F.struct(
            *(c[x].alias(x) for x in ("start", "end", "n", "pairs")), (26 / F.least(c["k"], F.lit(26.0))).alias("scale"),
            total(F.transform(values, lambda v: (v > 0).cast("double"))).alias("high"),
            total(neighbours(lambda a, b: ((a > 0) != (b > 0)).cast("double"))).alias("turns"),
            F.try_divide(total(neighbours(lambda a, b: a * b)), total(F.transform(values, lambda v: v * v))).alias("serial"))

    def tested(c: Column) -> Column:
        n, two, three = c["n"], SAME_TWO * c["scale"], SAME_THREE * c["scale"] * c["scale"]
        spread = F.sqrt(n * (n - 1) / 2 * two * (1 - two) + n * (n - 1) * (n - 2) * (three - two * two))
        mixed = 2 * c["high"] * (n - c["high"])
        return F.struct(
            c["start"].alias("start"), c["end"].alias("end"), n.alias("n"),
            ((c["pairs"] - n * (n - 1) / 2 * two) / spread).alias("evenness"),
            F.try_divide(c["turns"] - mixed / n, F.sqrt(F.greatest(mixed * (mixed - n), F.lit(0.0)) / (n * n * (n - 1)))).alias("runs"),
            (c["serial"] * F.sqrt(n)).alias("serial"))

    results = candidates
    for step in (coded, counted, summed, tested):
        results = F.transform(results, step)
    length_class = lambda n: sum(((n >= least).cast("int") for least in LENGTH_CLASSES[1:]), F.lit(0))
    return F.transform(
        F.filter(results, lambda c: (F.abs(c["runs"]) <= ORDERLY) & (F.abs(c["serial"]) <= ORDERLY)),
        lambda c: F.struct(c["start"].alias("start"), c["end"].alias("end"), length_class(c["n"]).alias("length_class"),
                           c["evenness"].alias("evenness")))


def evenness_limits(found: DataFrame) -> list[float]:
    """Per length class the highest evenness at which at most FALSE_SHARE of the finds are expected to be ordinary text.

    Ordinary strings fall below a limit with the normal distribution's
    probability, so their expected number is that times the number of all
    candidates of the class; classes keep the many short strings from deciding
    over the long ones. Evenness is counted in steps from -10 to 0, so at most
    505 rows reach the driver.
    """
    step = F.ceil(F.greatest(F.lit(-10.0), F.least(F.lit(0.0), F.col("candidate.evenness"))) * STEPS).cast("int")
    counts = (found.select(F.explode("candidates").alias("candidate"))
              .groupBy(F.col("candidate.length_class").alias("length_class"), step.alias("step")).count().collect())
    limits = [-math.inf] * len(LENGTH_CLASSES)
    for length_class in range(len(LENGTH_CLASSES)):
        own = sorted((row["step"], row["count"]) for row in counts if row["length_class"] == length_class)
        tests, finds = sum(n for _, n in own), 0
        for step, n in own:
            finds += n
            if step < 0 and tests * math.erfc(-step / STEPS / math.sqrt(2)) / 2 <= FALSE_SHARE * finds:
                limits[length_class] = step / STEPS
    return limits


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per row: doc_id and spans (start, end, kind), sorted by start and then kind.

    Kinds are `assign` (a value given to a name such as password), `access` (an
    access key id), `hex` and `random`: any other string of 20 or more symbols
    that its tests tell from ordinary text. A random string that touches a known
    form is not listed again. Places are code points, the end excluded. Null and
    empty texts have no spans. Each row is searched by itself; the limits of
    `random` come from all rows. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", known_spans(text).alias("known"), places(text, CANDIDATE).alias("places"))
    apart = F.filter("places", lambda c: ~F.exists("known", lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"])))
    found = cut_lineage(found.select("doc_id", "known", measured(apart).alias("candidates")))
    limits = F.array(*map(F.lit, evenness_limits(found)))
    random = F.filter("candidates", lambda c: c["evenness"] <= F.get(limits, c["length_class"]))
    random = F.transform(random, lambda c: F.struct(c["start"].alias("start"), F.lit(len(KNOWN_FORMS)).alias("order"),
                                                    c["end"].alias("end"), F.lit(RANDOM).alias("kind")))
    return found.select("doc_id", F.transform(F.array_sort(F.concat("known", random)), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))).alias("spans"))


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its number of secrets of each known form and all places, as kind:start:end lists."""
    of = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    known = F.filter("spans", lambda s: s["kind"] != RANDOM)
    return find_secrets(read_table(spark, root, "documents")).select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind, *_ in KNOWN_FORMS),
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))

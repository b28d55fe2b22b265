"""URL filtering by host and path rules, and by two character language models where no rule fits.

Everything is a DataFrame plan of built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylane.session import cut_lineage
from skylane.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: (host and path prefix, verdict)
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
ORDER = 4
#: Characters of the models besides letters: digits count as 0, all others as *.
MARKS = "0./-_?=%*"
START, END = "^", "$"
HELD_OUT_PARTS = 5

#: What `judge_pages` returns for pages that a rule decides, as DuckDB SQL over the table `pages`.
URL_RULES_SQL = r"""
WITH p AS (
  SELECT page_id,
         CASE WHEN contains(url, '://') THEN regexp_extract(url, '(?s)^.*?://([^/?#]*)', 1) ELSE '' END AS raw,
         CASE WHEN contains(url, '://') THEN regexp_extract(url, '(?s)^.*?://[^/?#]*([^?#]*)', 1) ELSE '' END AS path
  FROM pages
), h AS (
  SELECT page_id, translate(raw, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, path FROM p
), r(rule, rule_host, rule_path, verdict) AS (
  VALUES ('net/', 'net', '/', 'block'), ('example.net/en/', 'example.net', '/en/', 'allow'),
         ('example.com/de/', 'example.com', '/de/', 'block'), ('org/fr/', 'org', '/fr/', 'allow')
)
SELECT page_id, host, path, rule, verdict
FROM h JOIN r ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path of a URL; both empty for null or without `://`."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both null where none does.

    A rule `host/path` fits the host itself and its subdomains if the URL's
    path starts with the rule's. Rules are an argument's short list, so they
    become one expression.
    """
    rule = verdict = F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        rule_host, slash, rest = text.partition("/")
        fits = (host.eqNullSafe(rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rest)
        rule = F.when(fits, F.lit(text)).otherwise(rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def spelled(url: Column) -> Column:
    """The whole URL in the models' alphabet of 35 characters, padded by start marks and one end mark; null as empty."""
    text = F.translate(F.coalesce(url, F.lit("")), UPPER, LOWER)
    text = F.regexp_replace(F.regexp_replace(text, "[0-9]", "0"), r"[^a-z0./_?=%-]", "*")
    return F.concat(F.lit(START * (ORDER - 1)), text, F.lit(END))


def grams(urls: DataFrame, *columns: str) -> DataFrame:
    """One row per character of `spelled` with the ORDER - 1 characters before it, repeats within a URL counted."""
    pieces = F.transform(F.sequence(F.lit(1), F.length("spelled") - ORDER + 1),
                         lambda i: F.substring("spelled", i, F.lit(ORDER)))
    return urls.select(*columns, F.explode(pieces).alias("gram"))


def log_ratios(counts: DataFrame) -> DataFrame:
    """gram, ratio: log P(last character | those before) among accepted URLs less the same among rejected ones.

    counts has gram, accepted and rejected for every gram that occurs, so at most
    37 ** ORDER rows however many URLs there are. Orders are blended from short
    to long contexts: a context seen n times with t different successors trusts
    its own frequencies by n / (n + t) and the next shorter context for the rest.
    """
    blended = None
    for order in range(1, ORDER + 1):
        level = (counts.withColumn("tail", F.substring("gram", ORDER - order + 1, order)).groupBy("tail")
                 .agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
                 .withColumn("context", F.substring("tail", 1, order - 1)))
        contexts = level.groupBy("context").agg(*(
            f(c).alias(f"{c}_{name}") for c in ("accepted", "rejected")
            for name, f in (("n", F.sum), ("t", lambda c: F.count(F.when(F.col(c) > 0, 1))))))
        level = level.join(contexts, "context").withColumn("shorter", F.substring("tail", 2, order - 1))
        if blended is None:
            even = F.lit(1.0 / (len(LOWER) + len(MARKS) + 1))
            level = level.withColumns({"accepted_p": even, "rejected_p": even})
        else:
            level = level.join(blended.withColumnRenamed("tail", "shorter"), "shorter")
        own = lambda c: F.when(F.col(f"{c}_n") > 0, (F.col(c) + F.col(f"{c}_t") * F.col(f"{c}_p"))
                               / (F.col(f"{c}_n") + F.col(f"{c}_t"))).otherwise(F.col(f"{c}_p"))
        blended = level.select("tail", own("accepted").alias("accepted_p"), own("rejected").alias("rejected_p"))
    return blended.select(F.col("tail").alias("gram"), (F.log("accepted_p") - F.log("rejected_p")).alias("ratio"))


def url_scores(urls: DataFrame, ratios: DataFrame) -> DataFrame:
    """page_id, score: mean log ratio per character. The ratios' size is bounded by the alphabet, so they are broadcast."""
    return (grams(urls, "page_id").join(F.broadcast(ratios), "gram").groupBy("page_id")
            .agg(F.avg("ratio").alias("score")))


def threshold(scores: DataFrame) -> float:
    """The score that best separates accepted from rejected URLs (mean of both shares of right verdicts).

    scores has score and accepted. They are counted in steps of 0.01 from -10 to
    10, so at most 2001 rows reach the driver. 0 if one of the classes is missing.
    """
    step = F.greatest(F.lit(-1000), F.least(F.lit(1000), F.round(F.col("score") * 100))).cast("int")
    bins = sorted(scores.groupBy(step.alias("step")).agg(
        F.sum(F.col("accepted").cast("long")), F.sum((~F.col("accepted")).cast("long"))).collect())
    accepted, rejected = (sum(row[i] for row in bins) for i in (1, 2))
    if not accepted or not rejected:
        return 0.0
    best, at, above, below = -1.0, 0.0, accepted, 0
    for (step, good, bad), following in zip(bins, [*bins[1:], None]):
        if above / accepted + below / rejected > best:
            best, at = above / accepted + below / rejected, (step - 0.5) / 100
        above, below = above - good, below + bad
    return at


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """page_id, host, path, rule, verdict, score for every row.

    The longest fitting rule decides. URLs that rules allow or block teach two
    character models, four fifths of them for the counts and the rest for the
    threshold; where no rule fits, the verdict is `allow` if the URL's mean log
    ratio reaches the threshold. Rules see host and path, the models the whole URL
    with what follows `?` or `#`; a null URL is judged as an empty text. Rows that repeat a page_id share the mean score of its URLs.
    Without rules, or without URLs that they decide, every score is 0 and the
    verdict is `allow`.
    """
    host, path = host_and_path(F.col("url"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = (pages.select("page_id", "url", host.alias("host"), path.alias("path"))
              .withColumns({"rule": rule, "decided": verdict}))
    judged = cut_lineage(judged.withColumns({
        "spelled": spelled(F.col("url")), "accepted": F.col("decided") == "allow",
        "held_out": F.pmod(F.xxhash64("host", "path"), F.lit(HELD_OUT_PARTS)) == 0}).drop("url"))
    teaches = F.col("accepted").isNotNull() & ~F.col("held_out")
    counts = cut_lineage(
        grams(judged.select("spelled", (teaches & F.col("accepted")).alias("yes"),
                            (teaches & ~F.col("accepted")).alias("no")), "yes", "no")
        .groupBy("gram").agg(F.count(F.when(F.col("yes"), 1)).alias("accepted"),
                             F.count(F.when(F.col("no"), 1)).alias("rejected")))
    ratios = cut_lineage(log_ratios(counts))
    held_out = judged.where("accepted is not null and held_out")
    least = threshold(url_scores(held_out, ratios).join(held_out.select("page_id", "accepted"), "page_id"))
    scores = url_scores(judged.where("decided is null"), ratios)
    return judged.join(scores, "page_id", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("decided", F.when(F.coalesce("score", F.lit(0.0)) >= least, "allow").otherwise("block"))
        .alias("verdict"), "score")


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """A verdict for the URL of every page."""
    return judge_urls(read_table(spark, root, "pages").select("page_id", "url"))

"""Training rows, labels, buckets, balancing and the seeded split.

Sampling and splitting are decided by a hash of (seed, row key), so a row's
fate depends only on itself: the same seed gives the same rows whatever the
partitioning, and adding rows does not move existing ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["status_id", "flight_id"]
WEATHER_USED = ["temp", "pressure", "condition", "wind_speed", "wind_deg", "humidity"]
USED = ["departure_airport", "arrival_airport", "carrier", "designator", "departure_local",
        "arrival_local", "departure_gate_delay", "temp", "pressure", "condition", "wind_speed",
        "wind_deg", "humidity", "delay_mean", "all_punctual_cumulative", "all_punctual_stars",
        "all_delay_cumulative", "all_delay_stars"]

INF = float("inf")
BINARY_SPLITS = [-INF, 15.0, INF]
MULTICLASS_SPLITS = [-INF, 15.0, 30.0, 45.0, 60.0, INF]
TEMPERATURE_SPLITS = [-INF, 268.0, 308.0, INF]
WIND_SPLITS = [20.0 * i for i in range(19)]  # 0, 20, ..., 360; 360 falls in the last sector


def clean_training_rows(training: DataFrame, weather: bool = False) -> DataFrame:
    """Keep the key and the eighteen used columns; drop rows missing a needed one.

    Without weather the six weather columns are not checked, so rows that
    lack weather stay.
    """
    needed = [c for c in USED if weather or c not in WEATHER_USED]
    return training.select(*KEY, *USED).na.drop(how="any", subset=needed)


def bucketize(col: Column, splits: list[float]) -> Column:
    """Index of the left-closed bucket holding col; the last bucket also holds its upper end."""
    out = None
    for i in range(len(splits) - 1):
        lo, hi = splits[i], splits[i + 1]
        cond = col >= lo if lo != -INF else F.lit(True)
        cond = cond & ((col < hi) if i < len(splits) - 2 else (col <= hi))
        out = (F.when(cond, float(i)) if out is None else out.when(cond, float(i)))
    return out


def delay_splits(multiclass: bool) -> list[float]:
    return MULTICLASS_SPLITS if multiclass else BINARY_SPLITS


def delay_label(col: Column, multiclass: bool = False) -> Column:
    """Class of a delay in minutes: below 15, then 15-minute steps up to 60 or more."""
    return bucketize(col.cast("double"), delay_splits(multiclass))


def bucket_delay(rows: DataFrame, multiclass: bool = False) -> DataFrame:
    """Add label (gate delay class) and delay_mean_bucket (rated mean delay class)."""
    return rows.withColumns({
        "label": delay_label(F.col("departure_gate_delay"), multiclass),
        "delay_mean_bucket": delay_label(F.col("delay_mean"), multiclass)})


def bucket_weather(rows: DataFrame) -> DataFrame:
    """Add temp_bucket (below 268 K, to 308 K, above) and wind_sector (18 sectors of 20 degrees)."""
    return rows.withColumns({
        "temp_bucket": bucketize(F.col("temp"), TEMPERATURE_SPLITS),
        "wind_sector": bucketize(F.col("wind_deg"), WIND_SPLITS)})


def unit_hash(seed: int, salt: str, *cols: str) -> Column:
    """A uniform number in [0, 1) fixed by the seed and the row's key."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def train_test_split(rows: DataFrame, seed: int = 7, train_share: float = 0.75) -> DataFrame:
    """Add part: 'train' with probability train_share, else 'test', by (seed, key)."""
    return rows.withColumn("part", F.when(unit_hash(seed, "split", *KEY) < train_share, "train")
                           .otherwise("test"))


def _class_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("label").agg(F.count(F.lit(1)).alias("n"))


def class_weights(train: DataFrame) -> DataFrame:
    """Binary weights: label 0 weighs r = (N - n0) / N and label 1 weighs 1 - r.

    One aggregate gives (N, n0) as a single row, broadcast to every partition.
    """
    totals = train.agg(F.count(F.lit(1)).alias("_n"),
                       F.count_if(F.col("label") == 0).alias("_n0"))
    r = (F.col("_n") - F.col("_n0")) / F.col("_n")
    return (train.crossJoin(F.broadcast(totals))
                 .withColumn("weight", F.when(F.col("label") == 0, r).otherwise(1 - r))
                 .drop("_n", "_n0"))


def undersample_binary(train: DataFrame, seed: int = 36) -> DataFrame:
    """Keep every late row and each on-time row with probability min(1, 1.03 n1 / n0)."""
    totals = train.agg(F.count_if(F.col("label") == 0).alias("_n0"),
                       F.count_if(F.col("label") == 1).alias("_n1"))
    f = F.least(F.lit(1.0), F.try_divide(1.03 * F.col("_n1"), F.col("_n0")))
    return (train.crossJoin(F.broadcast(totals))
                 .filter((F.col("label") != 0) | (unit_hash(seed, "sample", *KEY) < f))
                 .drop("_n0", "_n1"))


def undersample_multiclass(train: DataFrame, seed: int = 36) -> DataFrame:
    """Keep the smallest class whole and each row of class k with probability
    min(1, 1.02 n_min / n_k); only classes that occur count."""
    counts = _class_counts(train)
    n_min = counts.agg(F.min("n").alias("_n_min"))
    fractions = (counts.crossJoin(n_min)
                 .select(F.col("label").alias("_label"),
                         F.least(F.lit(1.0), 1.02 * F.col("_n_min") / F.col("n")).alias("_f"),
                         (F.col("n") == F.col("_n_min")).alias("_smallest")))
    # One row per class that occurs: a handful of rows.
    return (train.join(F.broadcast(fractions), F.col("label") == F.col("_label"))
                 .filter(F.col("_smallest") | (unit_hash(seed, "sample", *KEY) < F.col("_f")))
                 .drop("_label", "_f", "_smallest"))

"""Current flight states from status documents as they arrive.

Each micro-batch appends the newest report of every flight that it names to a
table; the current state of a flight is the newest of its stored reports. So no
batch reads or rewrites what is stored, and neither the order of arrival nor a
batch that runs twice changes the result. `compact` writes the table anew with
one row per flight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylane.operators.history import current_states, flight_reports


def follow_flight_states(spark: SparkSession, source: str, table: str, checkpoint: str,
                         glob: str | None = None, files_per_batch: int | None = None) -> None:
    """Append the states in all status documents available now in the folder source to the table, then stop.

    The checkpoint records which files were read; a restart reads only the others.
    """
    reader = spark.readStream.schema(spark.read.option("pathGlobFilter", glob or "*").parquet(source).schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def append(batch: DataFrame, _batch_id: int) -> None:
        current_states(flight_reports(batch)).write.mode("append").parquet(table)

    (reader.parquet(source).writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def read_flight_states(spark: SparkSession, table: str) -> DataFrame:
    """One row per flight and day: the newest report in the table."""
    return current_states(spark.read.parquet(table))


def compact(spark: SparkSession, table: str, target: str) -> None:
    """Write the current states to the new folder target, spread by flight; the table stays as it is.

    Readers and the stream move to target once this has ended; a run that stops leaves both usable.
    """
    read_flight_states(spark, table).repartition(F.col("carrier"), F.col("flight_number")).write.parquet(target)

"""Fare-lookup files picked up as they land.

Each lookup drops a file named ROUTE_yyyyMMdd_REQUESTID.EXT whose extension
tells the outcome. The stream records one row per file name, in a table
keyed by name; a name that lands again is not processed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylane.sources.fares import earliest_landing, fare_file_keys
from skylane.sources.store import append_new_keys, read_stored

FARE_FILE_SCHEMA = "file_name STRING, landed_at TIMESTAMP_NTZ, body STRING"
OUTCOME_COLUMNS = ["file_name", "route", "travel_date", "request_id", "status", "landed_at", "body"]


def outcomes(files: DataFrame) -> DataFrame:
    """One outcome row per file name (earliest landing); unknown extensions give no row."""
    return (fare_file_keys(earliest_landing(files))
            .filter(F.col("status").isNotNull())
            .select(*OUTCOME_COLUMNS))


def stream_fare_files(spark: SparkSession, source: str, table: str, checkpoint: str,
                      glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Process every fare file available now into the outcome table, then stop.

    The checkpoint records which source files were consumed, so a restart
    processes each once; each micro-batch appends only file names not yet in
    the table, so a replayed batch adds nothing twice. Returns the table.
    """
    reader = spark.readStream.schema(FARE_FILE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        append_new_keys(outcomes(batch), table, "file_name")

    query = (stream.writeStream.foreachBatch(write_batch)
                   .option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True).start())
    query.awaitTermination()
    stored = read_stored(spark, table)
    if stored is None:
        return spark.createDataFrame([], outcomes(spark.createDataFrame([], FARE_FILE_SCHEMA)).schema)
    return stored

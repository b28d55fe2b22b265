"""Parallel fetching of payloads for a table of planned requests."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

PAYLOAD_SCHEMA = "key string, body string, error string, fetched_at timestamp_ntz"


def fetch_payloads(plan: DataFrame, fetch: Callable[[str], str], key: str = "key",
                   partitions: int = 8, pace_seconds: float = 0.0) -> DataFrame:
    """Map each planned key to fetch(key) in parallel; a failed call gives an error row.

    The plan is spread over `partitions` tasks; each task calls fetch for
    its keys in turn, sleeping pace_seconds between calls so the remote
    service sees at most `partitions` concurrent callers.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for k in batch[key]:
                try:
                    body, error = fetch(k), None
                except Exception as exc:  # one bad call must not fail the task
                    body, error = None, f"{type(exc).__name__}: {exc}"
                out.append((k, body, error, pd.Timestamp.now(tz="UTC").tz_localize(None)))
                if pace_seconds:
                    time.sleep(pace_seconds)
            yield pd.DataFrame(out, columns=["key", "body", "error", "fetched_at"])

    renamed = plan.select(plan[key].cast("string").alias(key))
    out = renamed.repartition(partitions).mapInPandas(run, PAYLOAD_SCHEMA)
    return out.withColumnRenamed("key", key) if key != "key" else out

"""Jobs on flight history against brute-force SQL, and the flight-state stream's restarts."""

from __future__ import annotations

import tempfile

import pytest
from skylane.plans import ingest, search
from skylane.plans.history_sql import HISTORY_SQL
from tests.compare import diff


ELSEWHERE = {"unpriced_itineraries": search.unpriced_itineraries, "refresh_training_table": ingest.refresh_training_table}


def test_refresh_at_both_ends_of_time(spark, root):
    whole = ingest.build_training_table(spark, root).count()
    assert ingest.refresh_training_table(spark, root, "2999-01-01T00:00").isEmpty()
    first = ingest.refresh_training_table(spark, root, "1999-01-01T00:00")
    assert first.where("change = 'added'").count() == first.count() == whole > 0

"""Dimension lists on made-up files, and laws of the search reports."""

from __future__ import annotations

from datetime import datetime

from skylane.plans import search
from skylane.sources import lists
from skylane.tables import read_table


def test_latest_readable_list_replaces_the_dimension(spark):
    # made up for the test: an old list, the current one, and later ones that are damaged on purpose
    bodies = ['{"airports": [{"fs": "OLD"}]}',
              '{"airports": [{"fs": "AAA", "iata": "", "latitude": 1.5}, {"fs": "AAA", "iata": "X"}, {"iata": "N"}, {"fs": "aaa"}]}',
              '{"airports": [{"fs": "CUT"}, {"fs": "CU', '{"airports": [{"fs": "CUT"}]', '{"airports": [{"fs": "CUT"}]} x',
              '{"airports": {"fs": "CUT"}}', '{"other": []}', "", None]
    files = spark.createDataFrame([(i, "airports", datetime(2024, 1, 1 + i), b) for i, b in enumerate(bodies)]
                                  + [(99, "routes", datetime(2024, 1, 1), '{"routes": [{"flightNumber": "7"}, {"flightNumber": "7"}]}')],
                                  "file_id long, kind string, fetched_at timestamp, body string")
    found = {r.fs: (r.iata, r.latitude) for r in lists.airport_dimension(files).collect()}
    assert found == {"AAA": ("", 1.5), "aaa": (None, None)}
    routes = lists.route_dimension(files).orderBy("position").collect()
    assert [(r.position, r.flight_number, r.carrier) for r in routes] == [(1, "7", None), (2, "7", None)]
    assert lists.airport_dimension(files.where("file_id > 1")).count() == 0


def test_every_search_has_one_outcome(spark, root):
    rows = search.search_outcomes(spark, root).collect()
    assert len(rows) == len({r.request_id for r in rows}) == read_table(spark, root, "search_requests").count()
    for r in rows:
        assert (r.outcome == "invalid") == (r.invalid_reason is not None)
        assert r.outcome not in ("ranked", "unpriced") or min(r.n_itineraries, r.n_offers, r.n_ranked) > 0
        assert r.outcome != "unrated" or (r.n_ranked == 0 and r.n_offers > 0)


def test_model_scored_search_keeps_its_laws(spark, root):
    rows = search.score_search_with_models(spark, root, "naive_bayes").collect()
    assert rows
    ranks: dict[int, list[int]] = {}
    for r in rows:
        ranks.setdefault(r.request_id, []).append(r.rank)
        assert r.predicted_delay in range(0, 15 * r.n_legs + 1, 15)
        assert r.price is not None or r.score == 1000
    assert all(sorted(of) == list(range(1, len(of) + 1)) for of in ranks.values())

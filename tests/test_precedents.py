"""Nearest earlier incidents of an event's cause against a comparison with every report."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from roadsense.functions.geo import ellipsoid_km_py
from roadsense.operators import precedents
from roadsense.sources.tables import read_event_requests, read_incident_log


def usable(rows):
    return rows.latitude.between(-90, 90) & rows.longitude.between(-180, 180) & ~((rows.latitude == 0) & (rows.longitude == 0))


def check(events, log, cell_rows):
    found = {}
    for r in precedents.nearest_precedents(events, log, cell_rows=cell_rows).orderBy("request_id", "rank").collect():
        found.setdefault(r.request_id, []).append((r["rank"], r.incident_id, pytest.approx(r.distance_km, abs=1e-9), r.requires_road_closure))
    reports = log.select("incident_id", "reported_at", "event_cause", "latitude", "longitude", "requires_road_closure").toPandas()
    reports = reports.sort_values("reported_at", kind="stable")
    asked = events.toPandas()
    expected = {}
    for e in asked[usable(asked) & asked.event_cause.notna()].itertuples():
        latest = reports[reports.reported_at < e.requested_at].drop_duplicates("incident_id", keep="last")
        latest = latest[(latest.event_cause == e.event_cause) & latest.requires_road_closure.notna() & usable(latest)]
        km = ellipsoid_km_py(e.latitude, e.longitude, latest.latitude.to_numpy(), latest.longitude.to_numpy())
        best = np.lexsort((latest.incident_id, km))[:5]
        if len(best):
            expected[e.request_id] = [(i + 1, latest.incident_id.iloc[j], km[j], latest.requires_road_closure.iloc[j])
                                      for i, j in enumerate(best)]
    assert found.keys() == expected.keys()
    assert all(found[r] == expected[r] for r in expected)
    return expected


@pytest.mark.parametrize("cell_rows", [64, precedents.CELL_ROWS])
def test_every_request_of_the_table(spark, odd, cell_rows):
    assert len(check(read_event_requests(spark, odd), read_incident_log(spark, odd), cell_rows)) > 300


def test_busy_places_revisions_and_times(spark, monkeypatch):
    """Made-up reports: most share one place, some move or change cause later; many events ask for one cell."""
    monkeypatch.setattr(precedents, "VISITS", 3)
    rows = [(i, i, "flood", 10.0, 20.0, i % 2 == 0) for i in range(60)]
    rows += [(3, 70, "fire", 10.0, 20.0, True), (4, 71, "flood", 11.0, 20.0, None), (5, 72, "flood", 10.5, 20.0, True), (90, 1, "flood", 0.0, 0.0, True)]
    log = spark.createDataFrame(rows + rows[:9], "incident_id long, t long, event_cause string, latitude double, longitude double, "
                                "requires_road_closure boolean").selectExpr("*", "timestamp_seconds(t) reported_at")
    events = [(i, cause, lat, 20.0, t) for i, (cause, lat, t) in enumerate(
        [("flood", lat, t) for lat in (10.0, 10.4, 0.0) for t in (0, 1, 5, 59, 70, 71, 72, 73)]
        + [("fire", 10.0, 70), ("fire", 10.0, 71), ("Flood", 10.0, 99), (None, 10.0, 99), ("flood", None, 99), ("flood", float("nan"), 99)])]
    asked = spark.createDataFrame(events, "request_id long, event_cause string, latitude double, longitude double, t long").selectExpr(
        "*", "timestamp_seconds(t) requested_at")
    check(asked, log, 4)
    assert precedents.nearest_precedents(asked, log.limit(0)).count() == precedents.nearest_precedents(asked.limit(0), log).count() == 0


def test_few_distances_are_measured_in_full(monkeypatch):
    """Made-up reports around one town: most are ruled out by a bound that is quick to take."""
    measured = []

    def count(*places):
        km = ellipsoid_km_py(*places)
        measured.append(km.size)
        return km

    monkeypatch.setattr(precedents, "ellipsoid_km_py", count)
    rng, n = np.random.default_rng(2), 4096
    place = {"latitude": rng.normal(21, 0.1, n), "longitude": rng.normal(79, 0.1, n), "event_cause": ["flood"] * n}
    reports = pa.table({"incident_id": np.arange(n), **place, "known": np.zeros(n, int), "until": np.full(n, 9), "requires_road_closure": [True] * n})
    events = pa.table({"request_id": np.arange(n), **place, "at": np.full(n, 5)}).slice(0, 200)
    found = precedents.search_cell(events, reports, 5)
    km = ellipsoid_km_py(place["latitude"][:200, None], place["longitude"][:200, None], place["latitude"], place["longitude"])
    assert found["incident_id"].to_numpy().reshape(200, 5).tolist() == np.argsort(km, axis=1)[:, :5].tolist()
    assert sum(measured) < 200 * n / 50


def test_a_search_begins_in_the_smallest_cell_around_the_event():
    """Made-up cells: a report at latitude 0 stretches the first one."""
    low, high = np.array([[0.0, 79.0], [21.0, 79.0]]), np.array([[21.5, 79.5], [21.2, 79.2]])
    cells = precedents.Outlines(np.array([7, 8]), *[np.array(["flood"] * 2, object)] * 2, low, high, *[np.zeros(2, int)] * 2)
    event, cell = cells.within("flood", np.array([[21.1, 79.1], [21.4, 79.4]]), *[np.full(2, x) for x in (5, np.inf, 9)], True)
    assert (event.tolist(), cell.tolist()) == ([0, 1], [8, 7])

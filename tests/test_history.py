"""Recent closures of a place as known at each report, and logs with other column names."""

from __future__ import annotations

import pytest

from roadsense.operators.cleaning import bind_columns
from roadsense.operators.history import closure_history
from roadsense.sources.tables import INCIDENT_LOG_SCHEMA, read_incident_log


def test_history_of_revised_old_and_simultaneous_reports(spark):
    """Made-up reports: (incident, hour of the report, junction, zone, closed)."""
    rows = [(1, 0, "A", "N", True), (2, 1, "A", "N", None), (3, 1, "A", "S", False), (1, 5, "B", "N", False),
            (4, 5, "A", "N", True), (4, 6, "A", "N", True), (5, 725, "A", None, True), (6, 726, None, "N", True), (7, 727, "A", "N", True)]
    log = spark.createDataFrame(rows, "incident_id long, hour long, junction string, zone string, requires_road_closure boolean")
    log = log.selectExpr("incident_id", "timestamp_seconds(hour * 3600) AS reported_at", "junction", "zone", "requires_road_closure")
    found = {(r[0], int(r[1].timestamp()) // 3600): tuple(r[2:]) for r in closure_history(log).collect()}
    assert found == {
        (1, 0): (0, 0, 0, 0), (2, 1): (1, 1, 1, 1), (3, 1): (1, 1, 0, 0),
        (1, 5): (0, 0, 1, 0),  # its own first report does not count
        (4, 5): (3, 1, 2, 1),  # the revision at the same instant is not known yet
        (4, 6): (2, 0, 2, 0),
        (5, 725): (1, 1, None, None),  # reports of hours 0 to 4 are too old
        (6, 726): (None, None, 1, 1), (7, 727): (1, 1, 1, 1)}
    assert closure_history(log.limit(0)).count() == 0


def test_columns_are_bound_by_the_mapping_alone(spark, odd):
    log = read_incident_log(spark, odd)
    names = {c: f"field {i}" for i, c in enumerate(log.columns)}
    other = log.selectExpr("'x' AS updated_date", *[f"`{c}` AS ` Field {i} `" for i, c in enumerate(log.columns)][::-1])
    bound = bind_columns(other, names, INCIDENT_LOG_SCHEMA)
    assert bound.schema == log.schema and bound.exceptAll(log).isEmpty() and log.exceptAll(bound).isEmpty()
    wrong = [({**names, "zone": "field 5"}, "field 5"), ({**names, "zone": "area"}, "area"), ({**names, "area": "updated_date"}, "area"),
             ({c: n for c, n in names.items() if c != "zone"}, "zone")]
    for mapping, column in wrong:
        with pytest.raises(ValueError, match=column):
            bind_columns(other, mapping, INCIDENT_LOG_SCHEMA)
    with pytest.raises(ValueError, match="field 4"):
        bind_columns(other.selectExpr("*", "1 AS `FIELD 4`"), names, INCIDENT_LOG_SCHEMA)

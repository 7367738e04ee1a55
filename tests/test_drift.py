"""Monthly drift of the features against a direct computation."""

from __future__ import annotations

import numpy as np
import pytest

from roadsense.operators import drift
from roadsense.plans import reports


def direct_drift(rows, month, feature):
    own, earlier = rows[rows.m == month][feature], rows[rows.m < month][feature]
    if feature in drift.COORDINATES:
        own, earlier = np.sort(own.dropna()), np.sort(earlier.dropna())
        if not len(own) or not len(earlier):
            return None
        x = np.concatenate([own, earlier])
        return abs(np.searchsorted(own, x, "right") / len(own) - np.searchsorted(earlier, x, "right") / len(earlier)).max()
    a, b = (side.astype(object).where(side.notna(), "(null)").value_counts(normalize=True) for side in (own, earlier))
    return a.sub(b, fill_value=0).abs().sum() / 2


def check(incidents):
    rows = incidents.where("requires_road_closure is not null and start_time is not null").selectExpr(
        "*", "date_format(start_time, 'yyyy-MM') m").select("m", *drift.CATEGORIES, *drift.COORDINATES).toPandas()
    found = drift.feature_drift(incidents).collect()
    months = sorted(rows.m.unique())[1:]
    assert sorted((r.year_month, r.feature) for r in found) == sorted(
        (m, f) for m in months for f in drift.CATEGORIES + drift.COORDINATES)
    for r in found:
        assert (r.month_rows, r.earlier_rows) == ((rows.m == r.year_month).sum(), (rows.m < r.year_month).sum())
        expected = direct_drift(rows, r.year_month, r.feature)
        assert r.drift is None if expected is None else r.drift == pytest.approx(expected, abs=1e-12), r


def test_every_month_of_the_log(spark, odd):
    check(reports.prepare_incidents(spark, odd))


def test_missing_and_equal_values(spark):
    """Made-up incidents: a month without coordinates, one equal to the first, and one with nothing in common."""
    rows = [(m, c, lat) for m, c, lat in [
        (1, "a", 1.0), (1, None, -0.0), (2, "a", None), (2, None, float("nan")), (3, "a", 0.0), (3, None, 1.0), (5, "z", 9.0)]]
    log = spark.createDataFrame(rows, "m int, event_cause string, latitude double").selectExpr(
        "make_timestamp_ntz(2024, m, 3, 4, 5, 6) start_time", "event_cause", "latitude", "latitude longitude", "true requires_road_closure",
        *[f"'x' {c}" for c in drift.CATEGORIES if c not in ("event_cause", "requires_road_closure")])
    check(log)
    found = {(r.year_month, r.feature): r.drift for r in drift.feature_drift(log).collect()}
    assert found["2024-02", "latitude"] is None and found["2024-03", "latitude"] == 0 and found["2024-05", "latitude"] == 1
    assert found["2024-03", "event_cause"] == 0 and found["2024-05", "event_cause"] == 1
    assert drift.feature_drift(log.limit(0)).count() == 0

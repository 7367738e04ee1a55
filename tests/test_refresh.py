"""Forecasts, retraining, calibration and publishing keep their stated laws."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadsense.operators import evaluation, forecast
from roadsense.operators.model import ModelParams, score
from roadsense.plans import model_jobs

MONDAY = dt.date(2024, 1, 1)


def made_up_counts(weeks: int, zones=("A", "B")) -> list[tuple]:
    """Every zone has the same incidents each week: two on Mondays at 8, one on Fridays at 17."""
    return [(z, MONDAY + dt.timedelta(days=7 * w + day), hour, n) for z in zones for w in range(weeks)
            for day, hour, n in ((0, 8, 2), (4, 17, 1))]


@pytest.mark.parametrize("weeks", [1, 2, 9])
def test_a_steady_week_is_forecast_exactly(spark, weeks):
    counts = spark.createDataFrame(made_up_counts(weeks), "zone string, day date, hour int, n long")
    found = forecast.forecast_week(counts, MONDAY + dt.timedelta(days=7 * weeks)).collect()
    assert len(found) == 2 * 168
    wanted = {dt.datetime(2024, 1, 1, 8) + dt.timedelta(days=7 * weeks): 2.0,
              dt.datetime(2024, 1, 5, 17) + dt.timedelta(days=7 * weeks): 1.0}
    assert all(abs(r.forecast_incidents - wanted.get(r.hour_start, 0.0)) < 1e-9 for r in found)


def test_the_forecast_knows_nothing_of_its_week(spark):
    rows, first = made_up_counts(6), MONDAY + dt.timedelta(days=42)
    later = [("A", first, 3, 500), ("New", first + dt.timedelta(days=2), 9, 7)]
    counts = spark.createDataFrame(rows + later, "zone string, day date, hour int, n long")
    found = {(r.zone, r.hour_start): r for r in forecast.compare_forecast(forecast.forecast_week(counts, first), counts).collect()}
    assert len(found) == 3 * 168
    assert found["A", dt.datetime(2024, 2, 12, 3)].forecast_incidents == 0
    assert found["A", dt.datetime(2024, 2, 12, 3)].actual_incidents == 500
    assert found["New", dt.datetime(2024, 2, 14, 9)].actual_incidents == 7
    assert {r.forecast_incidents for (zone, _), r in found.items() if zone == "New"} == {0.0}


def test_calibrated_probabilities_match_real_rates(spark, sf001):
    found = model_jobs.calibrate_closure_probabilities(spark, sf001).checkpoint()
    rate, mean, low, high = found.agg(F.avg(F.col("requires_road_closure").cast("int")), F.avg("calibrated_probability"),
                                      F.min("calibrated_probability"), F.max("calibrated_probability")).first()
    assert abs(mean - rate) <= 0.2 * rate and 0 <= low <= high <= 1
    pairs = sorted((r[0], r[1]) for r in found.select("raw_probability", "calibrated_probability").distinct().collect())
    assert [q for _, q in pairs] == sorted(q for _, q in pairs) and len(pairs) == len({p for p, _ in pairs})
    raw, realistic = (evaluation.roc_auc(found, c, "requires_road_closure").first()[0]
                      for c in ("raw_probability", "calibrated_probability"))
    assert realistic >= raw - 0.02

"""The best slot of an event equals scoring it once for each weekday and hour."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadsense.operators import model as closure, slots
from roadsense.plans import model_jobs
from roadsense.sources.tables import read_event_requests


def test_best_slots_equal_scoring_every_slot(spark, sf001):
    found = {r.request_id: r for r in model_jobs.best_event_slots(spark, sf001).collect()}
    planned = read_event_requests(spark, sf001).where("lower(event_type) = 'planned'")
    asked = {r.request_id: (r.day_name, r.hour) for r in planned.collect()}
    assert found.keys() == asked.keys() and len(found) > 50
    pipeline, _ = model_jobs.closure_model(spark, sf001)
    grid = spark.createDataFrame(slots.SLOTS, "day_name string, hour int")
    every = planned.drop("day_name", "hour").join(F.broadcast(grid))
    chances: dict[int, dict] = {}
    for r in closure.score(pipeline, slots.with_flags(every), "p").select("request_id", "day_name", "hour", "p").collect():
        chances.setdefault(r.request_id, {})[r.day_name, r.hour] = r.p
    own = {r.request_id: r.p for r in closure.score(pipeline, slots.with_flags(planned), "p").collect()}
    for request, r in found.items():
        least = min(chances[request].values())
        assert r.requested_probability == pytest.approx(own[request], abs=1e-12)
        assert r.best_probability == pytest.approx(least, abs=1e-12)
        near = [slot for slot in slots.SLOTS if chances[request][slot] <= least + 1e-12]
        assert (r.best_day_name, r.best_hour) == (asked[request] if asked[request] in near else near[0])
        assert asked[request] not in chances[request] or r.best_probability <= r.requested_probability

"""Missing junctions get the nearest known one."""

from __future__ import annotations

import pandas as pd

from roadsense.functions.geo import ellipsoid_km_py
from roadsense.operators import graph
from roadsense.plans import graph_jobs, reports

SCHEMA = "incident_id long, junction string, latitude double, longitude double"


def test_names_fixes_and_ties(spark):
    """Made-up incidents: padded names, blank names, bad fixes and two junctions equally near."""
    rows = [(1, "A", 10.0, 20.0), (2, " A ", 10.2, 20.0), (3, "B", 0.0, 0.0), (4, "B", 10.1, 20.2), (5, "b", 10.1, 19.8),
            (6, "Far", None, 20.0), (10, None, 10.11, 20.0), (11, "  ", 10.1, 20.2), (12, "", 0.0, 0.0), (13, None, 95.0, 20.0),
            (14, None, None, 20.0), (15, None, float("nan"), 20.0), (16, None, 0.0, 20.0)]
    filled = graph.fill_junctions(spark.createDataFrame(rows, SCHEMA)).orderBy("incident_id").collect()
    assert [(r.incident_id, r.junction) for r in filled[:6]] == [(i, name) for i, name, *_ in rows[:6]]
    assert not any(r.junction_missing for r in filled[:6])
    found = {r.incident_id: (r.junction, r.junction_km and round(r.junction_km, 9)) for r in filled[6:]}
    assert found[10] == ("A", round(float(ellipsoid_km_py(10.11, 20.0, 10.1, 20.0)), 9))
    assert found[11] == ("B", 0.0)
    assert [found[i] for i in (12, 13, 14, 15)] == [(None, None)] * 4
    assert found[16][0] == "A"
    tie = [(1, "B", 10.0, 20.5), (2, "A", 10.0, 19.5), (3, None, 10.0, 20.0)]
    assert graph.fill_junctions(spark.createDataFrame(tie, SCHEMA)).where("incident_id = 3").first().junction == "A"
    alone = graph.fill_junctions(spark.createDataFrame(rows[6:], SCHEMA)).collect()
    assert all(r.junction_missing and r.junction is None for r in alone)


def test_every_filled_junction_is_the_nearest(spark, odd):
    incidents = reports.prepare_incidents(spark, odd)
    rows = incidents.select("incident_id", "reported_at", "junction", "latitude", "longitude").toPandas()
    rows["name"] = rows.junction.str.strip(" ").replace("", None)
    usable = rows.latitude.between(-90, 90) & rows.longitude.between(-180, 180) & ~((rows.latitude == 0) & (rows.longitude == 0))
    sites = rows[usable & rows.name.notna()].groupby("name")[["latitude", "longitude"]].mean()
    found = graph_jobs.fill_missing_junctions(spark, odd).toPandas()
    assert len(found) == rows.name.isna().sum() > 100
    both = found.merge(rows[usable & rows.name.isna()], on=["incident_id", "reported_at"])
    assert found.nearest_junction.notna().sum() == len(both)
    for r in both.itertuples():
        km = pd.Series(ellipsoid_km_py(r.latitude, r.longitude, sites.latitude, sites.longitude), sites.index)
        assert abs(km.min() - r.distance_km) < 1e-9 and abs(km[r.nearest_junction] - r.distance_km) < 1e-9

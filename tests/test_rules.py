"""Hand-worked cases for the rules, rounding, metrics, split quotas and the tiny graph."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from roadsense.functions.geo import ellipsoid_km_py
from roadsense.functions.rounding import round_even
from roadsense.functions.rules import impact_category, impact_score
from roadsense.functions.timeparse import parse_start_time
from roadsense.operators import evaluation, graph
from roadsense.operators.features import split_quotas


def test_impact_score_and_category(spark):
    rows = [("VIP rally", "Yes"), ("vip_movement", "yes"), ("vip_movement", "true"), ("construction", "false"),
            (None, None), ("Fête procession", None)]
    df = spark.createDataFrame(rows, "cause string, road string")
    out = df.select(impact_score("cause", "road").alias("s"), impact_score("cause", "road", truthy=True).alias("t"))
    out = out.withColumn("c", impact_category("s")).withColumn("ct", impact_category("t")).collect()
    assert [(r.s, r.c) for r in out] == [(10, "Critical"), (8, "High"), (3, "Moderate"), (2, "Low"), (0, "Low"), (0, "Low")]
    assert out[2].t == 8 and out[2].ct == "High"


def test_start_time_parsing_is_strict(spark):
    # Made-up timestamps, including deliberately malformed ones.
    texts = ["2025-01-01 10:00:00", "2025-02-31 10:00:00", "2025-13-45 25:00:00", "31/02/2025 10:00",
             "00:00", "", "NA", "TBD", "unknown", None, " 2025-01-01 10:00:00", "2025-01-01 24:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_start_time("s")).collect()]
    assert got[0] is not None and got[0].hour == 10
    assert all(v is None for v in got[1:])


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (12.345,), (1.075,)], "x double")
    r = df.select(round_even("x", 0).alias("a"), round_even("x", 2).alias("b")).collect()
    assert [x.a for x in r[:3]] == [0.0, 2.0, 2.0]
    assert r[4].b == 1.08


def test_auc_and_confusion(spark):
    df = spark.createDataFrame([(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.2), (0, 0.1)], "y int, p double")
    assert abs(evaluation.roc_auc(df, "p", "y").first()[0] - 11 / 12) < 1e-12
    ge = df.withColumn("pred", (F.col("p") >= 0.5).cast("int"))
    cm = {(r.actual, r.predicted): r.rows for r in evaluation.confusion_matrix(ge, "y", "pred").collect()}
    assert cm == {(1, 1): 2, (0, 1): 1, (0, 0): 2, (1, 0): 0}
    curve = evaluation.roc_curve(df, "p", "y").orderBy(F.desc("threshold")).collect()
    pts = [(0.0, 0.0)] + [(r.fpr, r.tpr) for r in curve]
    area = sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(pts, pts[1:]))
    assert abs(area - 11 / 12) < 1e-12


def test_split_quotas():
    assert split_quotas(90, 10) == (18, 2)
    n0, n1 = split_quotas(14630 + 3659, 1318 + 329)
    assert n0 + n1 == math.ceil(0.2 * (14630 + 3659 + 1318 + 329))


def test_distance_formula():
    assert abs(ellipsoid_km_py(13, 77.6, 13.01, 77.6) - 1.1063) < 1e-4
    assert abs(ellipsoid_km_py(13, 77.6, 13, 77.61) - 1.0848) < 1e-4


def test_literal_events_and_name_normalisation(spark):
    from roadsense.operators.cleaning import normalize_columns
    from roadsense.sources.tables import event_requests_from_records
    # A made-up what-if event.
    ev = event_requests_from_records(spark, [{"request_id": 1, "event_type": "planned", "hour": 18,
                                               "day_name": "Saturday", "is_weekend": 1}])
    r = ev.first()
    assert r.request_id == 1 and r.hour == 18 and r.zone is None and len(ev.columns) == 14
    df = spark.createDataFrame([(1, 2)], "` Zone ` int, `Junction` int")
    assert normalize_columns(df).columns == ["zone", "junction"]

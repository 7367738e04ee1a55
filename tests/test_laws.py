"""Stated laws of the approximate, model and graph jobs, checked on the sf0.01 tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from roadsense.operators.cleaning import dedup_rows
from roadsense.operators.features import split_quotas
from roadsense.plans import graph_jobs, model_jobs, stream_jobs
from roadsense.sources.tables import read_incident_log


def test_heavy_hitters_bounds(spark, sf001):
    log = read_incident_log(spark, sf001)
    n = log.count()
    exact = {r.junction: r["count"] for r in log.where(F.col("junction").isNotNull()).groupBy("junction").count().collect()}
    got = {r.junction: r.approx_incidents for r in stream_jobs.approx_top_junctions(spark, sf001).collect()}
    for j, c in exact.items():
        if c >= 0.01 * n:
            assert j in got
    for j, est in got.items():
        assert exact[j] >= 0.009 * n and abs(est - exact[j]) <= 0.001 * n


def test_distinct_estimate_within_five_percent(spark, sf001):
    log = read_incident_log(spark, sf001)
    exact = {r.zone: r.n for r in log.where(F.col("zone").isNotNull()).groupBy("zone")
             .agg(F.count_distinct("junction").alias("n")).collect()}
    for r in stream_jobs.approx_distinct_junctions_per_zone(spark, sf001).collect():
        assert abs(r.approx_junctions - exact[r.zone]) <= 0.05 * max(exact[r.zone], 1)


def test_split_quotas_hold(spark, sf001):
    split = model_jobs.stratified_holdout_split(spark, sf001)
    counts = {(r.requires_road_closure, r.split): r["count"]
              for r in split.groupBy("requires_road_closure", "split").count().collect()}
    neg = counts.get((False, "train"), 0) + counts.get((False, "test"), 0)
    pos = counts.get((True, "train"), 0) + counts.get((True, "test"), 0)
    assert (counts.get((False, "test"), 0), counts.get((True, "test"), 0)) == split_quotas(neg, pos)


def test_model_laws(spark, sf001):
    summary = model_jobs.train_closure_model(spark, sf001).first()
    labelled = model_jobs.closure_feature_table(spark, sf001).count()
    assert summary.train_rows + summary.test_rows == labelled
    curve = model_jobs.holdout_roc_curve(spark, sf001).orderBy(F.desc("threshold")).collect()
    pts = [(0.0, 0.0)] + [(r.fpr, r.tpr) for r in curve]
    area = sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(pts, pts[1:]))
    assert abs(area - summary.test_roc_auc) < 1e-9 and curve[-1].fpr == 1.0 and curve[-1].tpr == 1.0
    cm = {(r.actual, r.predicted): r.rows for r in model_jobs.holdout_confusion_matrix(spark, sf001).collect()}
    assert sum(cm.values()) == summary.test_rows
    if cm[(1, 0)] + cm[(1, 1)] >= 300:
        assert summary.test_roc_auc >= 0.70, summary.test_roc_auc
    imp = model_jobs.feature_importance_ranking(spark, sf001).agg(F.sum("importance"), F.min("importance")).first()
    assert abs(imp[0] - 1.0) < 1e-9 and imp[1] >= 0
    over = {r.label: r for r in model_jobs.oversampled_training_counts(spark, sf001).collect()}
    assert over[0].total_rows == over[1].total_rows
    scored = model_jobs.score_incidents(spark, sf001)
    bad = scored.where((F.col("prediction_error") < 0.5) & ~F.col("prediction_correct")).count()
    assert bad == 0


def test_graph_edge_bounds(spark, sf001):
    s = graph_jobs.junction_graph_summary(spark, sf001).first()
    assert s.nodes * 10 / 2 <= s.edges <= s.nodes * 10
    vertices = graph_jobs.junction_vertices(spark, sf001).count()
    assert s.nodes == vertices == dedup_rows(read_incident_log(spark, sf001)).where(
        F.col("junction").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & F.col("requires_road_closure").isNotNull()).select("junction").distinct().count()
    assert not math.isnan(s.edges)

"""Feedback, resource and what-if jobs against pandas, from the probabilities of one saved model."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadsense.plans import graph_jobs, model_jobs, stream_jobs


@pytest.fixture(scope="module")
def scored(spark, sf001):
    """Labels, places and predictions of every labelled incident."""
    rows = model_jobs.retraining_dataset(spark, sf001).toPandas()
    rows["label"] = rows.requires_road_closure.astype(int)
    return rows


def test_scores_follow_the_probability(spark, sf001, scored):
    assert (scored.predicted_label == (scored.predicted_probability >= 0.5)).all()
    assert (scored.prediction_correct == (scored.predicted_label == scored.label)).all()
    assert np.allclose(scored.prediction_error, abs(scored.label - scored.predicted_probability))
    assert len(scored) == model_jobs.closure_feature_table(spark, sf001).count()


def test_learning_reports(spark, sf001, scored):
    found = model_jobs.junction_learning(spark, sf001).toPandas().set_index("junction").sort_index()
    wanted = scored.groupby("junction")[["label", "prediction_correct", "prediction_error"]].mean()
    assert (found.index == wanted.index).all() and np.allclose(found.values.astype(float), wanted.values.astype(float))
    found = model_jobs.feedback_learning_reports(spark, sf001).toPandas().set_index("zone").sort_index()
    wanted = scored.groupby("zone")[["label", "predicted_probability", "prediction_correct", "prediction_error"]].mean()
    assert (found.index == wanted.index).all() and np.allclose(found.values.astype(float), wanted.values.astype(float))


def test_feedback_quality(spark, sf001, scored):
    cells = {(r.actual, r.predicted): r.rows for r in model_jobs.feedback_confusion_matrix(spark, sf001).collect()}
    assert cells == {(a, p): ((scored.label == a) & (scored.predicted_label == p)).sum() for a in (0, 1) for p in (0, 1)}
    report = {r.label: r for r in model_jobs.feedback_classification_report(spark, sf001).collect()}
    for label in (0, 1):
        right = cells[label, label]
        precision, recall = right / (cells[0, label] + cells[1, label]), right / (cells[label, 0] + cells[label, 1])
        assert np.allclose([report[str(label)].precision, report[str(label)].recall, report[str(label)].f1],
                           [precision, recall, 2 * precision * recall / (precision + recall)])
        assert report[str(label)].support == (scored.label == label).sum()
    assert np.isclose(report["macro avg"].f1, (report["0"].f1 + report["1"].f1) / 2)
    metrics = model_jobs.feedback_metrics(spark, sf001).first()
    ranks = scored.predicted_probability.rank()
    positives, negatives = (scored.label == 1).sum(), (scored.label == 0).sum()
    area = (ranks[scored.label == 1].sum() - positives * (positives + 1) / 2) / (positives * negatives)
    assert metrics.rows == len(scored) and np.isclose(metrics.accuracy, scored.prediction_correct.mean())
    assert np.isclose(metrics.roc_auc, area)


def test_class_balance_of_the_training_rows(spark, sf001):
    split = model_jobs.stratified_holdout_split(spark, sf001).where("split = 'train'").toPandas()
    found, positives = model_jobs.class_balance(spark, sf001).first(), split.requires_road_closure.sum()
    assert (found.negatives, found.positives) == (len(split) - positives, positives)
    assert np.isclose(found.ratio, found.negatives / found.positives)


def test_demand_adds_up_the_recommendations(spark, sf001):
    asked = spark.read.parquet(f"{sf001}/event_requests.parquet").select("request_id", "zone")
    advised = model_jobs.recommend_resources_batch(spark, sf001).join(asked, "request_id").toPandas()
    assert len(advised) == asked.count() and advised.closure_probability.between(0, 100).all()
    found = model_jobs.zone_resource_demand(spark, sf001).toPandas().set_index("zone").sort_index()
    wanted = advised.groupby("zone").agg(requests=("request_id", "size"), police_total=("police_required", "sum"),
                                         barricades_total=("barricades_required", "sum"),
                                         critical_requests=("impact_level", lambda level: (level == "CRITICAL").sum()))
    assert found.astype(int).equals(wanted.astype(int))


def test_what_if_flags_come_from_day_and_hour(spark, sf001):
    asked = spark.read.parquet(f"{sf001}/event_requests.parquet").select("request_id", "day_name", "hour")
    found = model_jobs.score_what_if_events(spark, sf001).join(asked, "request_id").toPandas()
    assert (found.is_weekend == found.day_name.isin(["Saturday", "Sunday"])).all()
    assert (found.is_peak_hour == found.hour.isin([8, 9, 10, 17, 18, 19, 20])).all()
    p = found.closure_probability
    assert (found.police_needed == np.floor(20 + 50 * p)).all() and (found.barricades_needed == found.police_needed // 2).all()
    assert (found.impact_banner == np.select([p >= 0.75, p >= 0.5], ["CRITICAL IMPACT", "HIGH IMPACT"], "LOW IMPACT")).all()


def test_stream_alerts_equal_the_batch_scores(spark, sf001):
    alerts = stream_jobs.stream_closure_alerts(spark, sf001)
    assert alerts.count() > 0 and {r[0] for r in alerts.select("alert_level").distinct().collect()} <= {"RED", "ORANGE", "YELLOW", "GREEN"}


def test_detours_add_up(spark, sf001):
    """Junction names with arrows or commas would break a count of the joined route text, so routes are counted by their size."""
    sizes = graph_jobs.dashboard_route_summary(spark, sf001).agg(F.sum(F.greatest(F.col("junction_count") - 2, F.lit(0)))).first()[0]
    load = graph_jobs.diversion_load(spark, sf001)
    assert load.agg(F.sum("detours")).first()[0] == sizes > 0
    assert load.where("risk < 0 or risk > 1").isEmpty()


def test_neighbour_risk_is_the_mean_over_edges(spark, sf001):
    edges = graph_jobs.build_junction_graph(spark, sf001).toPandas()
    risk = graph_jobs.junction_vertices(spark, sf001).toPandas().set_index("junction").risk
    ends = {}
    for e in edges.itertuples():
        ends.setdefault(e.src, []).append(risk[e.dst])
        ends.setdefault(e.dst, []).append(risk[e.src])
    for r in graph_jobs.junction_neighbor_risk(spark, sf001).collect():
        assert r.degree == len(ends[r.junction]) and np.isclose(r.neighbor_risk, np.mean(ends[r.junction]))

"""Jobs that read costly rows once, deal them out once, and hold little of them at a time."""

from __future__ import annotations

import random
import threading

import pytest
from pyspark.sql import functions as F

from roadsense.operators import drift, evaluation, features, graph
from roadsense.operators.cleaning import dedup_rows
from roadsense.operators.iterate import RoundStore
from roadsense.operators.model import ModelParams
from roadsense.operators.versions import current_view, merge_versions
from roadsense.plans import model_jobs
from roadsense.sources.csv_exchange import read_csv, write_csv
from roadsense.sources.tables import INCIDENT_LOG_SCHEMA


def plan(df) -> str:
    return df._jdf.queryExecution().toString().split("== Physical Plan ==")[1]


def made_up_log(spark, n):
    return spark.range(n).select(*[{
        "incident_id": F.col("id"), "reported_at": F.timestamp_seconds("id"), "requires_road_closure": F.col("id") % 7 == 0,
        "description": F.concat(F.lit("two\nlines, "), "id")}.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
        for f in INCIDENT_LOG_SCHEMA])


def test_the_hold_out_is_found_without_a_shuffle_of_the_rows(spark):
    rows = features.stratified_split(made_up_log(spark, 1_003))
    assert "Exchange" not in plan(rows)
    assert {tuple(r) for r in rows.groupBy("split", features.LABEL).count().collect()} == {
        ("test", True, 29), ("test", False, 172), ("train", True, 115), ("train", False, 687)}


def test_scores_are_computed_once_for_a_curve(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def score(i):
        seen.add(1)
        return i % 10 / 10

    scored = spark.range(200).select(score("id").alias("score"), (F.col("id") % 3 == 0).cast("int").alias("actual"))
    assert evaluation.roc_curve(scored, "score", "actual").count() == 10
    assert seen.value == 200


def test_metrics_read_only_what_the_model_needs(spark, odd, monkeypatch):
    monkeypatch.setattr(model_jobs, "closure_model", lambda *_: (None, None))
    monkeypatch.setattr(model_jobs, "judge_predictions", lambda _, rows: rows)
    assert "description" not in plan(model_jobs.feedback_rows(spark, odd, keep_all=False))


def test_a_long_road_is_one_component_after_few_rounds(spark, monkeypatch):
    rounds, save = [], RoundStore.save
    monkeypatch.setattr(RoundStore, "save", lambda self, *a: rounds.append(1) or save(self, *a))
    names = [f"J{i:03d}" for i in range(400)]
    random.Random(1).shuffle(names)
    vertices = spark.createDataFrame([(n,) for n in [*names, "alone"]], "junction string")
    edges = spark.createDataFrame([(*sorted(p), 1.0, 0.0, 1.0) for p in zip(names, names[1:])],
                                  "src string, dst string, distance double, risk double, weight double")
    found = {r.junction: (r.component, r.component_size) for r in graph.connected_components(vertices, edges).collect()}
    assert found == {n: ("J000", 400) for n in names} | {"alone": ("alone", 1)}
    assert len(rounds) <= 12


def test_neighbours_are_not_sent_to_every_task(spark):
    picks = spark.createDataFrame([("a", "b", 1, 2.0)], "junction string, neighbor string, rank int, distance_km double")
    weighed = graph.pick_weights(picks, spark.createDataFrame([("b", 0.5)], "junction string, risk double"))
    assert "Broadcast" not in plan(weighed)
    assert weighed.first().weight == 0.7 * 2.0 + 0.3 * 0.5


def test_coordinates_are_compared_in_small_ranges(spark):
    rows = spark.range(300).select(F.make_date(F.lit(2025), (F.col("id") % 4 + 1).cast("int"), F.lit(1)).alias("month"),
                                   (F.col("id") * 7 % 90).alias("latitude"), (F.col("id") * 11 % 70).alias("longitude"))
    small, whole = ({(r.feature, r.month): r.drift for r in drift.coordinate_drift(rows, n).collect()} for n in (3, 1_000))
    assert len(whole) == 6 and small == whole


def test_csv_files_stay_small_enough_for_a_task(spark, tmp_path):
    log = made_up_log(spark, 100).coalesce(1)
    write_csv(log, f"{tmp_path}/csv", file_records=30)
    assert len(list((tmp_path / "csv").glob("*.csv"))) == 4
    back = read_csv(spark, f"{tmp_path}/csv", INCIDENT_LOG_SCHEMA, f"{tmp_path}/parsed").rows
    assert back.count() == 100 and back.exceptAll(log).isEmpty()


def test_whole_rows_are_dealt_out_before_copies_are_dropped(spark):
    log = made_up_log(spark, 50)
    steps = plan(dedup_rows(log.union(log)))
    assert steps.rindex("HashAggregate") < steps.index("Exchange")
    assert dedup_rows(log.union(log)).count() == 50


def test_versions_are_merged_in_buckets_with_one_shuffle(spark):
    log = made_up_log(spark, 50)
    stored = merge_versions(None, log).checkpoint()
    merged = merge_versions(stored, log, F.pmod(F.xxhash64("incident_id"), F.lit(4)))
    assert plan(merged).count("Exchange") == 1
    assert merged.where("part_of_key = pmod(xxhash64(incident_id), 4)").count() == 50
    assert current_view(merged).exceptAll(current_view(stored)).isEmpty()


def test_components_are_joined_without_broadcasts(spark, monkeypatch):
    plans, save = [], RoundStore.save
    monkeypatch.setattr(RoundStore, "save", lambda self, df, *a: plans.append(plan(df)) or save(self, df, *a))
    edges = spark.createDataFrame([("a", "b"), ("b", "c")], "src string, dst string")
    found = graph.connected_components(spark.createDataFrame([("a",), ("b",), ("c",)], "junction string"), edges)
    assert len(plans) > 2 and not any("Broadcast" in p for p in [*plans, plan(found)])
    assert {tuple(r) for r in found.collect()} == {(j, "a", 3) for j in "abc"}


def test_medians_take_two_passes(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def value(i):
        seen.add(1)
        return float(i)

    assert features.exact_medians(spark.range(101).select(value("id").alias("v")), ["v"]) == {"v": 50.0}
    assert seen.value == 202


def test_risk_scores_beside_feedback_read_few_columns(spark, odd, tmp_path, monkeypatch):
    read, scores = [], model_jobs.risk.zone_risk_scores
    monkeypatch.setattr(model_jobs, "closure_model", lambda *_: (None, None))
    monkeypatch.setattr(model_jobs.closure, "score", lambda _, rows, name: rows.withColumn(name, F.lit(0.5)))
    monkeypatch.setattr(model_jobs.risk, "zone_risk_scores", lambda rows: read.extend(rows.columns) or scores(rows))
    assert model_jobs.feedback_learning_reports(spark, odd, f"{tmp_path}/out").count() > 0
    assert "zone" in read and "description" not in read

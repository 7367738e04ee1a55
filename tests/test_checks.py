"""Guards: missing columns, one-class scores, and what a report reads."""

from __future__ import annotations

import statistics

import pytest
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.sql import functions as F

from roadsense.functions.calendar import SERVE_PEAK_HOURS
from roadsense.operators import evaluation, features
from roadsense.operators.features import FEATURES, exact_medians
from roadsense.operators.model import ModelParams, by_value, fit_closure_model, importance_table
from roadsense.plans import model_jobs, reports
from roadsense.sources.tables import read_event_requests, read_incident_log


def test_files_without_a_feature_or_the_label_are_refused(spark, odd, tmp_path):
    read_event_requests(spark, odd).drop("priority").write.parquet(f"{tmp_path}/event_requests.parquet")
    read_incident_log(spark, odd).drop("requires_road_closure").write.parquet(f"{tmp_path}/incident_log.parquet")
    with pytest.raises(ValueError, match="requires_road_closure"):
        model_jobs.closure_feature_table(spark, str(tmp_path))
    with pytest.raises(ValueError, match="priority"):
        model_jobs._event_rows(spark, str(tmp_path))


def test_auc_of_one_class_is_null(spark):
    one = spark.createDataFrame([(0.2, 1), (0.7, 1)], "s double, y int")
    assert evaluation.roc_auc(one, "s", "y").first()[0] is None
    assert {r.fpr for r in evaluation.roc_curve(one, "s", "y").collect()} == {None}


def test_a_zone_report_reads_three_columns(spark, odd):
    plan = reports.incidents_by_zone(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<incident_id:bigint,zone:string,reported_at:timestamp>" in plan


def test_unlabelled_reports_keep_their_features(spark, odd):
    """Live reports are scored before anyone has labelled them."""
    rows = reports.prepare_incidents(spark, odd)
    flagged = features.add_flags(rows, SERVE_PEAK_HOURS)
    assert flagged.where(F.col("requires_road_closure").isNull()).count() > 0
    assert flagged.count() == rows.count()


def test_trees_see_one_hot_columns_by_value(spark):
    rows = spark.createDataFrame([("a",), ("b",)], "c string")
    indexed = StringIndexer(inputCol="c", outputCol="i").fit(rows).transform(rows)
    encoded = OneHotEncoder(inputCol="i", outputCol="o").fit(indexed).transform(indexed)
    assert encoded.schema["o"].metadata["ml_attr"]["attrs"]
    assert not encoded.select(by_value("o")).schema["o"].metadata["ml_attr"]


def test_a_row_limit_leaves_categories_and_fill_values_whole(spark):
    """Made-up reports: each junction has one, and latitudes are skewed."""
    rows = [(i, "2024-01-01", "planned", "c", "z", f"j{i:02}", "High", i % 24, "Monday", "January", i * i / 100, None, 0, 0, i % 3 == 0)
            for i in range(60)]
    train = spark.createDataFrame(rows, "incident_id long, reported_at string, event_type string, event_cause string, zone string, "
                                  "junction string, priority string, hour int, day_name string, month string, latitude double, "
                                  "longitude double, is_weekend int, is_peak_hour int, requires_road_closure boolean")
    trained = fit_closure_model(train.withColumn("longitude", F.col("latitude") + 1), ModelParams(max_iter=1, max_rows=30, oversample=False))
    assert [n for n in trained.feature_names if "junction" in n] == [f"cat__junction_j{i:02}" for i in range(60)]
    assert float(trained.fills["latitude"]) == (29 * 29 + 30 * 30) / 200
    assert trained.class_counts["negatives"] + trained.class_counts["positives"] == 30


def test_an_event_without_a_feature_is_refused(spark, odd):
    with pytest.raises(ValueError, match="priority"):
        model_jobs.recommend_event(spark, odd, {c: None for c in FEATURES if c != "priority"})


def test_trees_get_only_categories_that_they_can_split_on(spark):
    """Made-up incidents, each at a junction of its own."""
    rows = spark.range(400).selectExpr(
        "id incident_id", "timestamp_seconds(id) reported_at", "'planned' event_type", "if(id % 3 = 0, 'flood', 'fire') event_cause",
        "'North' zone", "concat('j', id) junction", "'High' priority", "cast(id % 24 as int) hour", "'Monday' day_name", "'May' month",
        "21 + id / 1000 latitude", "79.0D longitude", "0 is_weekend", "0 is_peak_hour", "id % 3 = 0 requires_road_closure")
    trained = fit_closure_model(rows, ModelParams(max_iter=3, feature_subset="all", oversample=False))
    assert trained.pipeline.stages[-1].numFeatures == len(trained.encoded_names) < 20
    importance = {r.feature: r.importance for r in importance_table(trained).collect()}
    assert len(importance) == len(trained.feature_names) == 400 + 7 + 5 and sum(importance.values()) == pytest.approx(1)


def test_medians_are_exact_however_rough_the_sketch(spark):
    """Made-up numbers with nulls, NaN and many equal values."""
    rows = [(float(i * i % 7919), float(i % 3), None, float("nan") if i % 2 else -5.0) for i in range(3000)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    for accuracy in (20, 20_000):
        assert exact_medians(df, df.columns, accuracy) == {"a": statistics.median(r[0] for r in rows), "b": 1.0, "c": None, "d": -5.0}


def test_training_rows_are_stored_once(spark, odd):
    assert all("/training_rows/" in path for path in model_jobs._train_rows(spark, odd).inputFiles())

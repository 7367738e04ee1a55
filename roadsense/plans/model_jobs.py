"""Closure-model jobs: features, split, training, evaluation, feedback and recommendations.

The model is trained once per input and settings and saved in the shared
model store; every scoring job loads it from there (training it first when
it is missing).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from roadsense.functions.calendar import SERVE_PEAK_HOURS, TRAIN_PEAK_HOURS
from roadsense.operators import calibration, evaluation, features, model as closure, resources, risk, slots
from roadsense.operators.cleaning import dedup_rows, prepare_incidents
from roadsense.operators.iterate import RoundStore
from roadsense.session import fresh_dir, shared_root
from roadsense.sources import model_store
from roadsense.sources.tables import event_requests_from_records, read_event_requests, read_incident_log, require_stored, table_path

LABEL = features.LABEL
PROBABILITY = "closure_probability"
#: Columns of the log that hold the label or that features come from.
LOGGED_FEATURES = ["event_type", "event_cause", "zone", "junction", "priority", "start_time", "latitude", "longitude", LABEL]
_LOADED: dict[str, tuple] = {}


def _processed(spark, data_dir, columns: list[str] | None = None):
    """The processed incidents; with ``columns``, only these of the log are read."""
    return prepare_incidents(dedup_rows(read_incident_log(spark, data_dir), columns), dedup=False)


def _labelled(spark, data_dir, peak_hours=TRAIN_PEAK_HOURS, trim_day=False, keep_all=False):
    require_stored(spark, data_dir, "incident_log", LOGGED_FEATURES)
    rows = _processed(spark, data_dir, None if keep_all else LOGGED_FEATURES)
    return features.closure_features(rows, peak_hours, trim_day, keep_all)


def _split(spark, data_dir) -> DataFrame:
    """The labelled rows with their split.  They are stored first, as they are read several times."""
    return features.stratified_split(RoundStore(spark, "labelled_rows").save(_labelled(spark, data_dir)))


def _train_rows(spark, data_dir, split: DataFrame | None = None) -> DataFrame:
    """The training rows, stored for the jobs that go through them again and again."""
    split = _split(spark, data_dir) if split is None else split
    return RoundStore(spark, "training_rows").save(split.where(F.col("split") == "train").drop("split"))


def closure_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _labelled(spark, data_dir)


def stratified_holdout_split(spark, data_dir):
    return _split(spark, data_dir).select(*features.KEYS, LABEL, "split")


def class_balance(spark, data_dir):
    return features.class_balance(_train_rows(spark, data_dir))


def training_fill_values(spark, data_dir):
    return features.fill_values(_train_rows(spark, data_dir))


def oversampled_training_counts(spark, data_dir, params: closure.ModelParams = closure.ModelParams()):
    """Class sizes of the training split after oversampling, counted from the generated rows."""
    ts = closure.training_set(_train_rows(spark, data_dir), params)
    counts = ts.rows.groupBy(F.col("label").cast("int").alias("label")).agg(
        F.count_if(~F.col("synthetic")).cast("long").alias("original_rows"),
        F.count_if(F.col("synthetic")).cast("long").alias("synthetic_rows"),
        F.count(F.lit(1)).cast("long").alias("total_rows"))
    return counts.orderBy("label")


def approx_numeric_medians(spark, data_dir, accuracy: int = 100_000):
    """Approximate medians (relative rank error 1/accuracy) in one bounded-memory pass."""
    rows = _labelled(spark, data_dir)
    cols = ["hour", "latitude", "longitude"]
    long = rows.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], cols, "feature", "v")
    return long.where(F.col("v").isNotNull()).groupBy("feature").agg(
        F.percentile_approx("v", 0.5, accuracy).alias("approx_median"))


def closure_model(spark: SparkSession, data_dir: str, params: closure.ModelParams = closure.ModelParams(),
                  split: DataFrame | None = None):
    """The saved model for this input and settings: (pipeline, metadata).

    A caller that has the split rows at hand gives them as ``split``, so that training needn't derive them again.
    """
    key = model_store.input_fingerprint(spark, [table_path(data_dir, "incident_log")], (closure.FIT_VERSION, params))
    folder = f"{shared_root(spark)}/models/closure/{key}"
    if folder in _LOADED:
        return _LOADED[folder]
    path = model_store.find_committed(spark, folder)
    if path is None:
        trained = closure.fit_closure_model(_train_rows(spark, data_dir, split), params)
        importances = fresh_dir(spark, "feature_importance")
        closure.importance_table(trained).write.mode("errorifexists").parquet(importances)
        meta = {"feature_names": trained.encoded_names, "fills": trained.fills,
                "class_counts": trained.class_counts, "importances": importances}
        model_store.save_committed(spark, folder, trained.pipeline, meta)
        path = model_store.find_committed(spark, folder)
    _LOADED[folder] = model_store.load(spark, path)
    return _LOADED[folder]


def calibration_curve(spark: SparkSession, data_dir: str):
    """The curve saved with the model that makes its probabilities realistic, fitted on the training rows."""
    pipeline, meta = closure_model(spark, data_dir)
    folder = f"{meta['path']}/calibration"
    path = model_store.find_committed(spark, folder)
    if path is None:
        scored = closure.score(pipeline, _train_rows(spark, data_dir), PROBABILITY)
        curve = calibration.fit_calibration(scored, PROBABILITY, LABEL)
        path = model_store.save_committed(spark, folder, PipelineModel(stages=[curve]), {"groups": calibration.GROUPS})
    return model_store.load(spark, path)[0].stages[0]


def calibrate_closure_probabilities(spark, data_dir):
    """Raw and realistic closure probability of every hold-out row."""
    scored = _holdout_scored(spark, data_dir)
    return calibration.calibrate(calibration_curve(spark, data_dir), scored, PROBABILITY, "calibrated_probability").select(
        *features.KEYS, LABEL, F.col(PROBABILITY).alias("raw_probability"), "calibrated_probability")


def _holdout_scored(spark, data_dir, split: DataFrame | None = None):
    split = _split(spark, data_dir) if split is None else split
    pipeline, _ = closure_model(spark, data_dir, split=split)
    scored = closure.score(pipeline, split.where(F.col("split") == "test"), PROBABILITY)
    return scored.withColumns({"actual": F.col(LABEL).cast("int"),
                               "predicted": (F.col(PROBABILITY) > 0.5).cast("int")})


def train_closure_model(spark, data_dir, out_dir: str | None = None):
    """Train (or load) the model, evaluate on the hold-out and write the reports.

    Writes the hold-out confusion matrix, class report and every encoded
    feature's importance under ``out_dir``; returns the summary row.
    """
    split = _split(spark, data_dir)
    scored = _holdout_scored(spark, data_dir, split).select("actual", "predicted", PROBABILITY).checkpoint(eager=True)
    out = out_dir or fresh_dir(spark, "closure_training")
    cm = evaluation.confusion_matrix(scored, "actual", "predicted")
    cm.write.mode("errorifexists").parquet(f"{out}/holdout_confusion_matrix")
    evaluation.classification_report(cm).write.mode("errorifexists").parquet(f"{out}/holdout_classification_report")
    feature_importance_ranking(spark, data_dir).write.mode("errorifexists").parquet(f"{out}/feature_importance")
    sizes = split.groupBy().agg(F.count_if(F.col("split") == "train").cast("long").alias("train_rows"),
                                F.count_if(F.col("split") == "test").cast("long").alias("test_rows"))
    acc = scored.agg(F.avg((F.col("actual") == F.col("predicted")).cast("double"))).scalar()
    auc = evaluation.roc_auc(scored, PROBABILITY, "actual").scalar()
    return sizes.select("train_rows", "test_rows", acc.alias("test_accuracy"), auc.alias("test_roc_auc"))


def holdout_confusion_matrix(spark, data_dir):
    return evaluation.confusion_matrix(_holdout_scored(spark, data_dir), "actual", "predicted")


def holdout_classification_report(spark, data_dir):
    cm = evaluation.confusion_matrix(_holdout_scored(spark, data_dir), "actual", "predicted")
    return evaluation.classification_report(cm)


def holdout_roc_curve(spark, data_dir):
    return evaluation.roc_curve(_holdout_scored(spark, data_dir), PROBABILITY, "actual")


def feature_importance_ranking(spark, data_dir):
    _, meta = closure_model(spark, data_dir)
    return spark.read.parquet(meta["importances"]).orderBy(F.desc("importance"), F.asc("feature"))


def feedback_rows(spark, data_dir, trim_day: bool = False, keep_all: bool = True) -> DataFrame:
    """Every labelled processed row with the four prediction columns (serving flags).

    Without ``keep_all``, only the key, the features and the label are read and kept beside them.
    """
    pipeline, _ = closure_model(spark, data_dir)
    return judge_predictions(pipeline, _labelled(spark, data_dir, SERVE_PEAK_HOURS, trim_day, keep_all))


def judge_predictions(pipeline, rows: DataFrame) -> DataFrame:
    """Labelled feature rows with what the model predicts for them and how far off it is."""
    scored = closure.score(pipeline, rows, "predicted_probability")
    y = F.col(LABEL).cast("int")
    pred = (F.col("predicted_probability") >= 0.5).cast("int")
    return scored.withColumns({
        "predicted_label": pred,
        "prediction_correct": pred == y,
        "prediction_error": F.abs(y - F.col("predicted_probability"))})


def score_incidents(spark, data_dir):
    return feedback_rows(spark, data_dir, keep_all=False).select(
        *features.KEYS, "predicted_probability", "predicted_label", "prediction_correct", "prediction_error")


def junction_learning_report(feedback: DataFrame) -> DataFrame:
    return (feedback.where(F.col("junction").isNotNull()).groupBy("junction").agg(
        F.avg(F.col(LABEL).cast("int")).alias("closure_rate"),
        F.avg(F.col("prediction_correct").cast("int")).alias("prediction_accuracy"),
        F.avg("prediction_error").alias("avg_prediction_error")))


def zone_learning_report(feedback: DataFrame) -> DataFrame:
    return (feedback.where(F.col("zone").isNotNull()).groupBy("zone").agg(
        F.avg(F.col(LABEL).cast("int")).alias("actual_closure_rate"),
        F.avg("predicted_probability").alias("avg_predicted_probability"),
        F.avg(F.col("prediction_correct").cast("int")).alias("prediction_accuracy"),
        F.avg("prediction_error").alias("avg_prediction_error"))
        .orderBy(F.desc("actual_closure_rate"), F.asc("zone")))


def junction_learning(spark, data_dir):
    return junction_learning_report(feedback_rows(spark, data_dir, keep_all=False))


def _feedback_metrics(fb: DataFrame) -> DataFrame:
    y = F.col(LABEL).cast("int")
    auc = evaluation.roc_auc(fb.withColumn("actual", y), "predicted_probability", "actual").scalar()
    return fb.agg(F.count(F.lit(1)).cast("long").alias("rows"),
                  F.avg((F.col("predicted_label") == y).cast("double")).alias("accuracy")).select(
        "rows", "accuracy", auc.alias("roc_auc"))


def feedback_confusion_matrix(spark, data_dir):
    return evaluation.confusion_matrix(feedback_rows(spark, data_dir, keep_all=False), LABEL, "predicted_label")


def feedback_classification_report(spark, data_dir):
    cm = evaluation.confusion_matrix(feedback_rows(spark, data_dir, keep_all=False), LABEL, "predicted_label")
    return evaluation.classification_report(cm)


def feedback_metrics(spark, data_dir):
    scored = feedback_rows(spark, data_dir, keep_all=False).select(LABEL, "predicted_probability", "predicted_label")
    return _feedback_metrics(scored.checkpoint())


def retraining_dataset(spark, data_dir, out_dir: str | None = None):
    """Write every scored processed row with its prediction columns as Parquet."""
    processed_cols = _processed(spark, data_dir).columns
    fb = feedback_rows(spark, data_dir).select(*processed_cols, "predicted_probability", "predicted_label",
                                               "prediction_correct", "prediction_error")
    path = out_dir or fresh_dir(spark, "retraining_dataset")
    fb.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def feedback_learning_reports(spark, data_dir, out_dir: str | None = None):
    """Score every labelled row, write all feedback outputs and return the zone report."""
    fb = feedback_rows(spark, data_dir, trim_day=True)
    processed_cols = _processed(spark, data_dir).columns
    out = out_dir or fresh_dir(spark, "feedback")
    fb = fb.select(*processed_cols, "predicted_probability", "predicted_label", "prediction_correct",
                   "prediction_error")
    fb.write.mode("errorifexists").parquet(f"{out}/feedback")
    stored = spark.read.parquet(f"{out}/feedback")
    junction_learning_report(stored).write.mode("errorifexists").parquet(f"{out}/junction_learning_report")
    deduped = dedup_rows(read_incident_log(spark, data_dir), ["zone", "junction", LABEL])
    risk.zone_risk_scores(deduped).write.mode("errorifexists").parquet(f"{out}/zone_risk_scores")
    risk.junction_risk_scores(deduped).write.mode("errorifexists").parquet(f"{out}/junction_risk_scores")
    stored.write.mode("errorifexists").parquet(f"{out}/retraining_dataset")
    zone = zone_learning_report(stored)
    zone.write.mode("errorifexists").parquet(f"{out}/zone_learning_report")
    return spark.read.parquet(f"{out}/zone_learning_report")


def _event_rows(spark, data_dir) -> DataFrame:
    require_stored(spark, data_dir, "event_requests", features.FEATURES)
    return read_event_requests(spark, data_dir)


def recommend_resources(spark, data_dir, events: DataFrame | None = None) -> DataFrame:
    """Scored event requests with tiers and zone-scaled police and barricade counts."""
    pipeline, _ = closure_model(spark, data_dir)
    scored = closure.score(pipeline, _event_rows(spark, data_dir) if events is None else events, PROBABILITY)
    multipliers = risk.zone_multipliers(dedup_rows(read_incident_log(spark, data_dir), ["zone", LABEL]))
    return resources.recommendations(scored, multipliers, PROBABILITY)


REC_COLUMNS = ["request_id", "closure_probability", "impact_level", "alert_level", "resource_multiplier",
               "zone_multiplier", "police_required", "barricades_required", "diversion_plan"]


def recommend_resources_batch(spark, data_dir, out_dir: str | None = None):
    """Write the scored requests with recommendations and return them as stored."""
    path = out_dir or fresh_dir(spark, "recommendations")
    recommend_resources(spark, data_dir).select(*REC_COLUMNS).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def recommend_event(spark, data_dir, event: dict) -> DataFrame:
    """Recommendation for one event that an operator types in: a record of the twelve features."""
    missing = [c for c in features.FEATURES if c not in event]
    if missing:
        raise ValueError(f"the event lacks required features: {', '.join(missing)}")
    events = event_requests_from_records(spark, [event])
    return recommend_resources(spark, data_dir, events).select(*REC_COLUMNS[1:])


def zone_resource_demand(spark, data_dir):
    return resources.zone_demand(recommend_resources(spark, data_dir))


def score_what_if_events(spark, data_dir):
    """Scenarios scored with weekend and peak flags derived from day and hour."""
    pipeline, _ = closure_model(spark, data_dir)
    scored = closure.score(pipeline, slots.with_flags(_event_rows(spark, data_dir)), PROBABILITY)
    return resources.what_if_columns(scored, PROBABILITY).select(
        "request_id", "is_weekend", "is_peak_hour", PROBABILITY, "impact_banner", "police_needed",
        "barricades_needed")


def best_event_slots(spark, data_dir):
    """The weekday and hour in which each planned event would least likely close a road."""
    pipeline, meta = closure_model(spark, data_dir)
    planned = slots.with_flags(_event_rows(spark, data_dir).where(F.lower("event_type") == "planned"))
    scored = closure.score(pipeline, planned, PROBABILITY)
    return slots.best_slot(slots.slot_probabilities(pipeline, meta["feature_names"], scored, "_chances"), "_chances", PROBABILITY)

"""Descriptive, risk and data-quality report jobs over the incident log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadsense.operators import cleaning, drift, explore, history, quality, risk
from roadsense.sources.csv_exchange import read_csv, read_delivery, write_csv
from roadsense.sources.tables import INCIDENT_LOG_SCHEMA, read_incident_log
from roadsense.session import fresh_dir

LABEL = risk.LABEL


def _deduped(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The log without copies: the given columns, or all."""
    return cleaning.dedup_rows(read_incident_log(spark, data_dir), list(columns) or None)


def _timed(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Processed incidents with the given columns beside the calendar and impact ones."""
    rows = _deduped(spark, data_dir, "start_time", "event_cause", LABEL, *columns)
    return cleaning.prepare_incidents(rows, dedup=False)


def _processed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.prepare_incidents(read_incident_log(spark, data_dir))


def _write_processed(log: DataFrame, out: str) -> DataFrame:
    """Write the processed incidents and their profile, and return the incidents as stored."""
    cleaning.prepare_incidents(log).write.mode("errorifexists").parquet(f"{out}/incidents")
    stored = log.sparkSession.read.parquet(f"{out}/incidents")
    cleaning.null_profile(stored).withColumn("rows", F.lit(stored.count())).write.mode("errorifexists").parquet(f"{out}/profile")
    return stored


def prepare_incidents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the processed incident table, with the rows and the nulls of each column beside it.

    See :func:`roadsense.operators.cleaning.prepare_incidents`.
    """
    return _write_processed(read_incident_log(spark, data_dir), out_dir or fresh_dir(spark, "processed_incidents"))


def prepare_incidents_from_csv(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """The same from a log that is delivered as CSV files with headers.

    Records that cannot be read go to ``<out_dir>/quarantine`` with their text.
    """
    out = out_dir or fresh_dir(spark, "processed_incidents")
    delivered = read_delivery(spark, csv_dir, INCIDENT_LOG_SCHEMA, f"{out}/parsed")
    delivered.quarantined.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return _write_processed(delivered.rows, out)


def prepare_foreign_log(log: DataFrame, mapping: dict[str, str], out_dir: str | None = None) -> DataFrame:
    """The same from a log with other column names; ``mapping`` gives the log's name of each incident-log column."""
    bound = cleaning.bind_columns(log, mapping, INCIDENT_LOG_SCHEMA)
    return _write_processed(bound, out_dir or fresh_dir(log.sparkSession, "processed_incidents"))


def table_profile(spark, data_dir):
    return cleaning.table_profile(read_incident_log(spark, data_dir))


def null_profile(spark, data_dir):
    return cleaning.null_profile(_deduped(spark, data_dir))


def top_causes(spark, data_dir, k: int = 15):
    return explore.top_counts(_deduped(spark, data_dir, "event_cause"), "event_cause", k)


def incidents_by_zone(spark, data_dir):
    return explore.counts_by(_deduped(spark, data_dir, "zone"), "zone")


def top_junctions(spark, data_dir, k: int = 15):
    return explore.top_counts(_deduped(spark, data_dir, "junction"), "junction", k)


def incidents_by_hour(spark, data_dir):
    return explore.incidents_by_hour(_timed(spark, data_dir))


def incidents_by_weekday(spark, data_dir):
    return explore.incidents_by_weekday(_timed(spark, data_dir))


def weekday_hour_counts(spark, data_dir):
    return explore.weekday_hour_counts(_timed(spark, data_dir))


def closure_value_counts(spark, data_dir):
    return explore.closure_value_counts(_deduped(spark, data_dir, LABEL))


def cause_zone_crosstab(spark, data_dir, k: int = 10):
    return explore.cause_zone_crosstab(_deduped(spark, data_dir, "event_cause", "zone"), k)


def impact_category_counts(spark, data_dir):
    return explore.impact_category_counts(_timed(spark, data_dir))


def overview_kpis(spark, data_dir):
    return explore.overview_kpis(_deduped(spark, data_dir, "junction", "zone", LABEL))


def dimension_values(spark, data_dir):
    return explore.dimension_values(_timed(spark, data_dir, "event_type", "zone", "junction", "priority"))


def mean_location(spark, data_dir):
    return explore.mean_location(_deduped(spark, data_dir, "latitude", "longitude"))


def zone_risk_scores(spark, data_dir):
    return risk.zone_risk_scores(_deduped(spark, data_dir, "zone", LABEL))


def junction_risk_scores(spark, data_dir):
    return risk.junction_risk_scores(_deduped(spark, data_dir, "junction", LABEL))


def top_risk_zones(spark, data_dir, k: int = 10):
    return risk.top_risk_zones(_deduped(spark, data_dir, "zone", LABEL), k)


def top_risk_junctions(spark, data_dir, k: int = 10):
    return risk.top_risk_junctions(_deduped(spark, data_dir, "junction", LABEL), k)


def zone_closure_multipliers(spark, data_dir):
    return risk.zone_multipliers(_deduped(spark, data_dir, "zone", LABEL))


def cause_closure_rates(spark, data_dir):
    return risk.cause_closure_rates(_deduped(spark, data_dir, "event_cause", LABEL))


def zone_hour_closure_rates(spark, data_dir):
    return risk.zone_hour_closure_rates(_timed(spark, data_dir, "zone"))


def zone_monthly_trend(spark, data_dir):
    return risk.zone_monthly_trend(_timed(spark, data_dir, "zone"))


def zone_impact_mix(spark, data_dir):
    return risk.zone_impact_mix(_timed(spark, data_dir, "zone"))


def ingest_quality_summary(spark, data_dir):
    return quality.ingest_quality_summary(read_incident_log(spark, data_dir))


def conflicting_revisions(spark, data_dir):
    return quality.conflicting_revisions(_deduped(spark, data_dir, LABEL))


def late_reports_by_zone(spark, data_dir):
    return quality.late_reports_by_zone(_timed(spark, data_dir, "zone"))


def junction_zone_conflicts(spark, data_dir):
    return quality.junction_zone_conflicts(_deduped(spark, data_dir, "junction", "zone"))


def junction_incident_profile(spark, data_dir):
    return quality.junction_incident_profile(_timed(spark, data_dir, "junction", "zone", "latitude", "longitude"))


def incident_csv_roundtrip(spark, data_dir, out_dir: str | None = None):
    """Export the log as CSV and read it back with the fixed schema.

    The parsed text is staged in ``<out_dir>/parsed``; rows that fail the
    schema are written to ``<out_dir>/quarantine``.  The result is the rows
    read back.
    """
    out = out_dir or fresh_dir(spark, "csv_roundtrip")
    write_csv(read_incident_log(spark, data_dir), f"{out}/csv")
    imported = read_csv(spark, f"{out}/csv", INCIDENT_LOG_SCHEMA, staging_path=f"{out}/parsed")
    imported.quarantined.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return imported.rows


def zone_peak_load(spark, data_dir):
    """Incidents and closures per zone in peak and off-peak hours, to size shifts."""
    return explore.zone_peak_load(_timed(spark, data_dir, "zone"))


def junction_hotspot_trend(spark, data_dir):
    """Monthly closure rate of each junction and its change from the month before."""
    return risk.junction_hotspot_trend(_timed(spark, data_dir, "junction"))


def closure_history_features(spark, data_dir):
    """Recent incidents and closures at each incident's junction and zone, as known when it was reported."""
    return history.closure_history(_deduped(spark, data_dir, "junction", "zone", LABEL))


def feature_drift_report(spark, data_dir):
    """How far each month's incidents differ from all earlier ones, feature by feature."""
    columns = ["event_type", "zone", "junction", "priority", "latitude", "longitude"]
    return drift.feature_drift(_timed(spark, data_dir, *columns))

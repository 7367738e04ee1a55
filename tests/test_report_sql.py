"""Report and graph-input jobs equal their reference SQL on the test tables."""

from __future__ import annotations

import pytest

from roadsense.plans import graph_jobs, model_jobs, reports, stream_jobs
from roadsense.plans import report_sql as sql
from tests.compare import same_rows

CASES = [
    (reports.null_profile, sql.NULL_PROFILE, False),
    (reports.top_causes, sql.TOP_CAUSES, True),
    (reports.incidents_by_zone, sql.INCIDENTS_BY_ZONE, False),
    (reports.top_junctions, sql.TOP_JUNCTIONS, True),
    (reports.incidents_by_hour, sql.INCIDENTS_BY_HOUR, False),
    (reports.incidents_by_weekday, sql.INCIDENTS_BY_WEEKDAY, True),
    (reports.weekday_hour_counts, sql.WEEKDAY_HOUR_COUNTS, False),
    (reports.closure_value_counts, sql.CLOSURE_VALUE_COUNTS, False),
    (reports.cause_zone_crosstab, sql.CAUSE_ZONE_CROSSTAB, False),
    (reports.impact_category_counts, sql.IMPACT_CATEGORY_COUNTS, False),
    (reports.overview_kpis, sql.OVERVIEW_KPIS, False),
    (reports.dimension_values, sql.DIMENSION_VALUES, False),
    (reports.mean_location, sql.MEAN_LOCATION, False),
    (reports.zone_risk_scores, sql.ZONE_RISK_SCORES, False),
    (reports.junction_risk_scores, sql.JUNCTION_RISK_SCORES, False),
    (reports.top_risk_zones, sql.TOP_RISK_ZONES, True),
    (reports.top_risk_junctions, sql.TOP_RISK_JUNCTIONS, True),
    (reports.zone_closure_multipliers, sql.ZONE_CLOSURE_MULTIPLIERS, False),
    (reports.cause_closure_rates, sql.CAUSE_CLOSURE_RATES, False),
    (reports.zone_hour_closure_rates, sql.ZONE_HOUR_CLOSURE_RATES, False),
    (reports.zone_monthly_trend, sql.ZONE_MONTHLY_TREND, False),
    (reports.zone_impact_mix, sql.ZONE_IMPACT_MIX, False),
    (reports.ingest_quality_summary, sql.INGEST_QUALITY_SUMMARY, False),
    (reports.conflicting_revisions, sql.CONFLICTING_REVISIONS, False),
    (reports.late_reports_by_zone, sql.LATE_REPORTS_BY_ZONE, False),
    (reports.junction_zone_conflicts, sql.JUNCTION_ZONE_CONFLICTS, False),
    (reports.junction_incident_profile, sql.JUNCTION_INCIDENT_PROFILE, False),
    (reports.zone_peak_load, sql.ZONE_PEAK_LOAD, False),
    (reports.junction_hotspot_trend, sql.JUNCTION_HOTSPOT_TREND, False),
    (reports.closure_history_features, sql.CLOSURE_HISTORY, False),
    (graph_jobs.junction_vertices, sql.JUNCTION_VERTICES, False),
    (graph_jobs.route_request_distances, sql.ROUTE_REQUEST_DISTANCES, False),
    (model_jobs.closure_feature_table, sql.CLOSURE_FEATURE_TABLE, False),
    (stream_jobs.latest_incident_versions, sql.LATEST_INCIDENT_VERSIONS, False),
    (reports.prepare_incidents, sql.PREPARE_INCIDENTS, False),
    (stream_jobs.stream_prepare_incidents, sql.PREPARE_INCIDENTS, False),
    (stream_jobs.stream_zone_risk_scores, sql.ZONE_RISK_SCORES, False),
    (stream_jobs.stream_latest_incident_versions, sql.LATEST_INCIDENT_VERSIONS, False),
    (stream_jobs.stream_hourly_junction_counts, sql.HOURLY_JUNCTION_COUNTS, False),
]


@pytest.mark.parametrize("job,query,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_equals_sql(spark, request, folder, job, query, ordered):
    data_dir = request.getfixturevalue(folder)
    same_rows(job(spark, data_dir), query, data_dir, ordered)

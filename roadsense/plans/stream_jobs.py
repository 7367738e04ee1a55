"""Streaming jobs run over the incident log as it lands, plus bounded-memory summaries.

Each streaming job treats the incident-log dataset in the data folder as the
landing location, processes all that has arrived (``availableNow``) and
returns its output table.  Output and checkpoint folders default to new
folders under the shared checkpoint root; pass the same ones again to resume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadsense.operators import sketches
from roadsense.operators.versions import CurrentIncidentTable
from roadsense.plans.model_jobs import closure_model
from roadsense.session import fresh_dir
from roadsense.sources.tables import read_incident_log, table_path
from roadsense.streaming import incidents as streams


def landing(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """(folder, file glob) under which the incident log's files arrive."""
    path = table_path(data_dir, "incident_log")
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(p).isDirectory():
        return path, "*.parquet"
    return data_dir.rstrip("/"), p.getName()


def _dirs(spark, name, out_dir, checkpoint_dir):
    base = fresh_dir(spark, name)
    return out_dir or f"{base}/table", checkpoint_dir or f"{base}/checkpoint"


def stream_prepare_incidents(spark, data_dir, out_dir=None, checkpoint_dir=None) -> DataFrame:
    src, glob = landing(spark, data_dir)
    out, ck = _dirs(spark, "stream_prepare", out_dir, checkpoint_dir)
    return streams.stream_prepare(spark, src, out, ck, glob)


def stream_zone_risk_scores(spark, data_dir, out_dir=None, checkpoint_dir=None) -> DataFrame:
    src, glob = landing(spark, data_dir)
    out, ck = _dirs(spark, "stream_zone_risk", out_dir, checkpoint_dir)
    return streams.stream_zone_risk(spark, src, out, ck, glob)


def stream_hourly_junction_counts(spark, data_dir, out_dir=None, checkpoint_dir=None) -> DataFrame:
    src, glob = landing(spark, data_dir)
    out, ck = _dirs(spark, "stream_hourly_counts", out_dir, checkpoint_dir)
    return streams.stream_hourly_junction_counts(spark, src, out, ck, glob)


def stream_closure_alerts(spark, data_dir, out_dir=None, checkpoint_dir=None) -> DataFrame:
    pipeline, _ = closure_model(spark, data_dir)
    src, glob = landing(spark, data_dir)
    out, ck = _dirs(spark, "stream_alerts", out_dir, checkpoint_dir)
    return streams.stream_closure_alerts(spark, src, out, ck, pipeline, glob)


def stream_latest_incident_versions(spark, data_dir, out_dir=None, checkpoint_dir=None) -> DataFrame:
    src, glob = landing(spark, data_dir)
    out, ck = _dirs(spark, "stream_latest_versions", out_dir, checkpoint_dir)
    return streams.stream_latest_versions(spark, src, out, ck, glob)


def latest_incident_versions(spark, data_dir, out_dir=None, batches: int = 3) -> DataFrame:
    """Fold the log into the current-incident table in arrival-order batches.

    The log is cut at reported_at quantiles into ``batches`` slices that are
    merged one after another, as later log batches would be.
    """
    log = read_incident_log(spark, data_dir)
    table = CurrentIncidentTable(spark, out_dir or fresh_dir(spark, "latest_versions"))
    qs = [i / batches for i in range(1, batches)]
    cut_values = log.agg(F.percentile_approx(F.unix_micros("reported_at"), qs, 10_000)).first()[0] or [] if qs else []
    lo = None
    for hi in cut_values + [None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.unix_micros("reported_at") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.unix_micros("reported_at") <= F.lit(hi))
        table.apply(log.where(cond))
        lo = hi
    return table.read()


def approx_distinct_junctions_per_zone(spark, data_dir):
    return sketches.approx_distinct_by(read_incident_log(spark, data_dir), "zone", "junction")


def approx_top_junctions(spark, data_dir, support: float = 0.01):
    return sketches.heavy_hitters(read_incident_log(spark, data_dir), "junction", support)

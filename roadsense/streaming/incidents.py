"""Streaming versions of the incident jobs.

Exact duplicates are dropped across batches by the key (incident_id,
reported_at): rows equal in that key are copies of one report, so the state
holds two columns per report instead of whole rows.  State lives in the
RocksDB store so it can outgrow executor memory.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from roadsense.functions.calendar import SERVE_PEAK_HOURS
from roadsense.functions.rules import alert_level
from roadsense.functions.timeparse import ntz_as_utc, parse_start_time
from roadsense.functions.rounding import round_even
from roadsense.operators import cleaning, features, model as closure, versions
from roadsense.sources.parted import PartedTable
from roadsense.sources.tables import INCIDENT_LOG_SCHEMA

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COPY_KEY = ["incident_id", "reported_at"]
COUNT_PART_DAYS = 28


def read_incident_stream(spark: SparkSession, source_dir: str, glob: str = "*.parquet",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Incident-log files arriving in ``source_dir`` as a stream, with the fixed schema."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    # Batches may land as files or as folders of files, but a log that is one file has nothing below it.
    reader = (spark.readStream.schema(INCIDENT_LOG_SCHEMA).option("pathGlobFilter", glob)
              .option("recursiveFileLookup", str("*" in glob).lower()))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def distinct_reports(stream: DataFrame) -> DataFrame:
    return stream.dropDuplicates(COPY_KEY)


def _prepare_rows(rows: DataFrame) -> DataFrame:
    """The row-level part of prepare_incidents (the dedup is done by the stream)."""
    return cleaning.prepare_incidents(rows, dedup=False)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_prepare(spark, source_dir, out_dir, checkpoint_dir, glob="*.parquet") -> DataFrame:
    """Append processed rows to ``out_dir``; returns the table."""
    rows = _prepare_rows(distinct_reports(read_incident_stream(spark, source_dir, glob)))
    q = (rows.writeStream.format("parquet").option("path", out_dir)
         .option("checkpointLocation", checkpoint_dir).outputMode("append")
         .trigger(availableNow=True).start())
    _run(q)
    return spark.read.schema(rows.schema).parquet(out_dir)


def _latest_snapshot(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The snapshot of the highest committed batch of a table written batch by batch."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{table_dir}/_commits")
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(p))
    if not names:
        return None
    return spark.read.parquet(f"{table_dir}/batch-{names[-1]}")


def _commit_snapshot(spark: SparkSession, table_dir: str, batch_id: int, df: DataFrame) -> None:
    """Write a full snapshot for ``batch_id`` under a new name, then its commit marker.

    A replayed batch writes an identical snapshot beside the first one;
    nothing is overwritten or deleted.
    """
    name = f"{batch_id:012d}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{table_dir}/batch-{name}")
    jvm = spark._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{table_dir}/_commits/{name}")
    marker.getFileSystem(spark._jsc.hadoopConfiguration()).create(marker, False).close()


def stream_zone_risk(spark, source_dir, out_dir, checkpoint_dir, glob="*.parquet") -> DataFrame:
    """Zone risk scores kept current: label sums and counts per zone, as state."""
    rows = distinct_reports(read_incident_stream(spark, source_dir, glob))
    sums = (rows.where(F.col("zone").isNotNull()).groupBy("zone")
            .agg(F.sum(F.col("requires_road_closure").cast("int")).alias("closures"),
                 F.count("requires_road_closure").alias("labelled")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        scores = batch.select("zone", F.when(F.col("labelled") > 0, round_even(
            F.col("closures") * 100.0 / F.col("labelled"), 2)).alias("risk_score"))
        _commit_snapshot(batch.sparkSession, out_dir, batch_id, scores)

    q = (sums.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    _run(q)
    snap = _latest_snapshot(spark, out_dir)
    return snap if snap is not None else spark.createDataFrame([], "zone string, risk_score double")


def stream_hourly_junction_counts(spark, source_dir, out_dir, checkpoint_dir, glob="*.parquet",
                                  late_after_hours: int = 24) -> DataFrame:
    """Hourly counts per junction of reports logged within a day of their start.

    Late or unparsed rows go to ``<out_dir>/set_aside``.  Counts are kept as
    windowed state and upserted into ``<out_dir>/counts`` after each batch.  The order
    of arrival makes no report late, so there is no watermark and no window is dropped.
    """
    rows = distinct_reports(read_incident_stream(spark, source_dir, glob))
    start = parse_start_time("start_time")
    tagged = rows.withColumn("start_utc", ntz_as_utc(start))
    late = F.col("reported_at") > F.col("start_utc") + F.expr(f"INTERVAL {int(late_after_hours)} HOURS")
    aside = tagged.where(F.col("start_utc").isNull() | late).drop("start_utc")
    counted = tagged.where(F.col("junction").isNotNull() & F.col("start_utc").isNotNull() & ~late)
    q1 = (aside.writeStream.format("parquet").option("path", f"{out_dir}/set_aside")
          .option("checkpointLocation", f"{checkpoint_dir}/set_aside").trigger(availableNow=True).start())
    windows = (counted.groupBy("junction", F.window("start_utc", "1 hour"))
               .agg(F.count(F.lit(1)).alias("incidents"),
                    F.count_if(F.col("requires_road_closure")).alias("closures"))
               .select("junction", F.col("window.start").alias("window_start"), "incidents", "closures"))
    # A batch mostly holds recent starts, so it rewrites the last weeks only.
    table = PartedTable(spark, f"{out_dir}/counts", F.floor(F.unix_seconds("window_start") / (COUNT_PART_DAYS * 86400)))

    def newest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
        if current is None:
            return batch
        keys = ["junction", "window_start"]
        return current.join(batch.select(keys), keys, "left_anti").unionByName(batch)

    q2 = (windows.writeStream.outputMode("update").foreachBatch(lambda batch, _: table.merge(batch, newest))
          .option("checkpointLocation", f"{checkpoint_dir}/counts").trigger(availableNow=True).start())
    _run(q1)
    _run(q2)
    counts = table.read()
    return counts if counts is not None else spark.createDataFrame([], windows.schema)


def stream_closure_alerts(spark, source_dir, out_dir, checkpoint_dir, pipeline: PipelineModel,
                          glob="*.parquet") -> DataFrame:
    """Score each distinct arriving report and append its alert colour."""
    rows = _prepare_rows(distinct_reports(read_incident_stream(spark, source_dir, glob)))
    feats = features.add_flags(rows, SERVE_PEAK_HOURS)
    scored = closure.score(pipeline, feats, "closure_probability")
    out = scored.select(*features.KEYS, "closure_probability", alert_level("closure_probability").alias("alert_level"))
    q = (out.writeStream.format("parquet").option("path", out_dir)
         .option("checkpointLocation", checkpoint_dir).outputMode("append").trigger(availableNow=True).start())
    _run(q)
    return spark.read.schema(out.schema).parquet(out_dir)


def stream_latest_versions(spark, source_dir, out_dir, checkpoint_dir, glob="*.parquet") -> DataFrame:
    """Merge each arriving batch into the current-incident table by incident_id."""
    table = versions.CurrentIncidentTable(spark, out_dir)

    q = (read_incident_stream(spark, source_dir, glob).writeStream.foreachBatch(lambda batch, _: table.apply(batch))
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    _run(q)
    return table.read()

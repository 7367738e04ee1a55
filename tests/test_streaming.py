"""Streaming jobs: restart from a checkpoint loses and repeats nothing; batch order does not matter."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from roadsense.operators.cleaning import prepare_incidents
from roadsense.operators.versions import CurrentIncidentTable, current_view, merge_versions
from roadsense.sources.tables import read_incident_log
from roadsense.streaming import incidents as streams


def _land(df, folder, name):
    df.coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, name))


def test_prepare_stream_restart_and_cross_batch_duplicates(spark, odd):
    log = read_incident_log(spark, odd).limit(3000).cache()
    first, second = log.where(F.col("incident_id") % 2 == 0), log.where(F.col("incident_id") % 2 == 1)
    # Copies of rows from the first batch arrive again in the second.
    second = second.unionByName(first.limit(50))
    work = tempfile.mkdtemp(prefix="stream-test-", dir="/tmp")
    landing, out, ck = f"{work}/landing", f"{work}/out", f"{work}/ck"
    _land(first, landing, "batch1")
    streams.stream_prepare(spark, f"{landing}/batch1", out, ck)
    # The second file lands in a folder the same query then reads after restart.
    src = f"{work}/all"
    _land(first, src, "a")
    out2, ck2 = f"{work}/out2", f"{work}/ck2"
    streams.stream_prepare(spark, src, out2, ck2, glob="*.parquet")
    _land(second, src, "b")
    got = streams.stream_prepare(spark, src, out2, ck2, glob="*.parquet")
    expected = prepare_incidents(first.unionByName(second))
    assert got.count() == expected.count()
    assert got.exceptAll(expected.select(*got.columns)).count() == 0


def test_latest_versions_any_batch_order(spark, odd):
    log = read_incident_log(spark, odd)
    parts = [log.where(F.col("incident_id") % 3 == i) for i in range(3)]
    a = current_view(merge_versions(merge_versions(merge_versions(None, parts[0]), parts[1]), parts[2]))
    b = current_view(merge_versions(merge_versions(merge_versions(None, parts[2]), parts[0]), parts[1]))
    again = current_view(merge_versions(merge_versions(None, log), log))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(again).count() == 0 and a.count() == log.select("incident_id").distinct().count()


def test_current_table_commits(spark, odd):
    log = read_incident_log(spark, odd)
    table = CurrentIncidentTable(spark, tempfile.mkdtemp(prefix="current-", dir="/tmp") + "/t")
    table.apply(log.where(F.col("reported_at") < "2025-09-01"))
    table.apply(log.where(F.col("reported_at") >= "2025-09-01"))
    table.apply(log.where(F.col("reported_at") >= "2025-09-01"))
    assert table.read().count() == log.select("incident_id").distinct().count()


def test_a_small_batch_rewrites_only_its_buckets(spark, odd):
    log = read_incident_log(spark, odd)
    table = CurrentIncidentTable(spark, tempfile.mkdtemp(prefix="current-", dir="/tmp") + "/t")
    assert table.read().count() == 0 and table.apply(log.limit(0)) == []
    assert len(table.apply(log)) == 16
    before, rows = table.table.parts(), sorted(map(str, table.read().collect()))
    one = log.where(F.col("incident_id") == log.first().incident_id)
    touched = table.apply(one)
    after = table.table.parts()
    assert len(touched) == 1 and {p for p in before if before[p] != after[p]} == set(touched)
    assert sorted(map(str, table.read().collect())) == rows
    with pytest.raises(ValueError, match="kept in parts by"):
        CurrentIncidentTable(spark, table.table.path, buckets=8).read()


def test_an_interrupted_merge_leaves_the_table(spark, odd):
    log = read_incident_log(spark, odd)
    table = CurrentIncidentTable(spark, tempfile.mkdtemp(prefix="current-", dir="/tmp") + "/t")
    table.apply(log.limit(50))
    before = table.table.parts()

    def fail(current, rows):
        return rows.withColumn("latitude", F.raise_error(F.lit("the power went out")).cast("double"))

    with pytest.raises(Exception, match="the power went out"):
        table.table.merge(log, fail)
    assert table.table.parts() == before and table.read().count() > 0


def test_hourly_counts_in_any_batch_order(spark, odd):
    """Later reports arriving first change no count."""
    log = read_incident_log(spark, odd)
    old = F.col("reported_at") < "2025-09-01"
    counts = []
    for order in ([log], [log.where(~old), log.where(old)]):
        work = tempfile.mkdtemp(prefix="hourly-", dir="/tmp")
        for i, batch in enumerate(order):
            _land(batch, f"{work}/landing", f"b{i}")
            table = streams.stream_hourly_junction_counts(spark, f"{work}/landing", f"{work}/out", f"{work}/ck")
        counts.append(sorted(map(tuple, table.collect())))
    assert counts[0] and counts[0] == counts[1]


def test_a_single_file_log_ignores_folders_beside_it(spark, tmp_path):
    log = spark.range(3).selectExpr("id AS incident_id", "timestamp_seconds(id) AS reported_at")
    log.coalesce(1).write.parquet(f"{tmp_path}/written")
    part = next(p for p in (tmp_path / "written").iterdir() if p.suffix == ".parquet")
    (tmp_path / "archive").mkdir()
    for folder in (tmp_path, tmp_path / "archive"):
        (folder / "incident_log.parquet").write_bytes(part.read_bytes())
    log = streams.read_incident_stream(spark, str(tmp_path), "incident_log.parquet")
    seen = []
    q = log.writeStream.foreachBatch(lambda b, i: seen.append(b.count())).option(
        "checkpointLocation", f"{tmp_path}/ck").trigger(availableNow=True).start()
    q.awaitTermination()
    assert sum(seen) == 3

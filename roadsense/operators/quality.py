"""Data-quality reports on one load of the incident log."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from roadsense.functions.rounding import round_even
from roadsense.functions.timeparse import ntz_as_utc, start_time_is_valid

LABEL = "requires_road_closure"
# Leading or trailing white space of any kind.
PADDED_PATTERN = r"^\s|\s$"


def ingest_quality_summary(log: DataFrame) -> DataFrame:
    """Duplicates, revisions, bad or missing times, missing labels, zero fixes, padding.

    Two shuffles: rows grouped on every column (multiplicity per distinct row),
    then per incident_id; a final one-row aggregate sums the per-incident counts.
    """
    distinct = log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("_n"))
    flagged = distinct.select(
        "incident_id", "_n",
        (F.col("start_time").isNotNull() & ~start_time_is_valid("start_time")).alias("_bad"),
        F.col("start_time").isNull().alias("_null_start"),
        F.col(LABEL).isNull().alias("_null_label"),
        ((F.col("latitude") == 0.0) & (F.col("longitude") == 0.0)).alias("_zero"),
        (F.coalesce(F.col("zone").rlike(PADDED_PATTERN), F.lit(False))
         | F.coalesce(F.col("junction").rlike(PADDED_PATTERN), F.lit(False))).alias("_padded"),
    )
    per_incident = flagged.groupBy("incident_id").agg(
        F.sum("_n").alias("raw"), F.count(F.lit(1)).alias("rows"),
        F.count_if("_bad").alias("bad"), F.count_if("_null_start").alias("null_start"),
        F.count_if("_null_label").alias("null_label"), F.count_if("_zero").alias("zero"),
        F.count_if("_padded").alias("padded"))
    return per_incident.agg(
        F.coalesce(F.sum("raw"), F.lit(0)).cast("long").alias("raw_rows"),
        F.coalesce(F.sum(F.col("raw") - F.col("rows")), F.lit(0)).cast("long").alias("duplicate_rows"),
        F.count_if((F.col("rows") > 1) & F.col("incident_id").isNotNull()).cast("long").alias("revised_incidents"),
        F.coalesce(F.sum("bad"), F.lit(0)).cast("long").alias("bad_start_times"),
        F.coalesce(F.sum("null_start"), F.lit(0)).cast("long").alias("null_start_times"),
        F.coalesce(F.sum("null_label"), F.lit(0)).cast("long").alias("null_labels"),
        F.coalesce(F.sum("zero"), F.lit(0)).cast("long").alias("zero_locations"),
        F.coalesce(F.sum("padded"), F.lit(0)).cast("long").alias("padded_names"),
    )


def conflicting_revisions(deduped: DataFrame) -> DataFrame:
    """Incidents with both a true and a false closure label among their reports."""
    per = deduped.groupBy("incident_id").agg(
        F.count(F.lit(1)).cast("long").alias("versions"),
        F.count_if(F.col(LABEL)).cast("long").alias("closure_true"),
        F.count_if(~F.col(LABEL)).cast("long").alias("closure_false"),
        F.max_by(F.col(LABEL), F.col("reported_at")).alias("latest_label"),
    )
    return per.where((F.col("closure_true") > 0) & (F.col("closure_false") > 0))


def late_reports_by_zone(processed: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Share of each zone's timed incidents logged more than a day after they started."""
    start_utc = ntz_as_utc("start_time")
    late = F.col("reported_at") > start_utc + F.expr(f"INTERVAL {int(late_after_hours)} HOURS")
    timed = F.col("start_time").isNotNull()
    agg = (processed.where(F.col("zone").isNotNull()).groupBy("zone").agg(
        F.count_if(timed).cast("long").alias("timed_incidents"),
        F.count_if(timed & late).cast("long").alias("late_reports")))
    return agg.withColumn(
        "late_share_pct",
        F.when(F.col("timed_incidents") > 0,
               round_even(F.col("late_reports") * 100.0 / F.col("timed_incidents"), 2)))


def junction_zone_conflicts(deduped: DataFrame) -> DataFrame:
    """Junctions seen under two or more zones, their main zone and off-zone rows.

    Pairs (junction, zone) are counted first with map-side combine, so a busy
    junction contributes one row per zone and partition, never its raw rows.
    """
    pairs = (deduped.where(F.col("junction").isNotNull() & F.col("zone").isNotNull())
             .groupBy("junction", "zone").agg(F.count(F.lit(1)).alias("n")))
    per = pairs.groupBy("junction").agg(
        F.count(F.lit(1)).cast("long").alias("zones"),
        F.min_by("zone", F.struct((-F.col("n")).alias("neg_n"), F.col("zone"))).alias("main_zone"),
        (F.sum("n") - F.max("n")).cast("long").alias("off_zone_rows"))
    return per.where(F.col("zones") >= 2)


def junction_incident_profile(processed: DataFrame) -> DataFrame:
    """One profile row per non-null junction."""
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return (processed.where(F.col("junction").isNotNull()).groupBy("junction").agg(
        F.count(F.lit(1)).cast("long").alias("incidents"),
        F.count_if(F.col(LABEL)).cast("long").alias("closures"),
        F.avg("impact_score").alias("mean_impact_score"),
        F.count_distinct("zone").cast("long").alias("zones"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
        F.count_if(located).cast("long").alias("located_incidents")))

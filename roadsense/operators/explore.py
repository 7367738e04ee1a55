"""Descriptive aggregates behind the dashboard's charts.

Every keyed count leaves out rows whose key is null; totals still count them.
Values compare exactly: case, spaces and Unicode matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from roadsense.functions.calendar import DAY_NAMES, SERVE_PEAK_HOURS


def counts_by(df: DataFrame, key: str, out: str = "incidents") -> DataFrame:
    """Row count per non-null value of ``key`` (partial aggregation map-side)."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).cast("long").alias(out)))


def top_counts(df: DataFrame, key: str, k: int, out: str = "incidents") -> DataFrame:
    """The ``k`` most frequent non-null values; ties by value ascending."""
    return counts_by(df, key, out).orderBy(F.desc(out), F.asc(key)).limit(k)


def incidents_by_hour(processed: DataFrame) -> DataFrame:
    return counts_by(processed, "hour")


def _day_frame(spark: SparkSession) -> DataFrame:
    """Seven rows, Monday first: day_name and ISO day_number."""
    names = F.array(*[F.lit(d) for d in DAY_NAMES])
    return spark.range(1, 8).select(
        F.element_at(names, F.col("id").cast("int")).alias("day_name"),
        F.col("id").cast("int").alias("day_number"))


def incidents_by_weekday(processed: DataFrame) -> DataFrame:
    """All seven days, Monday first, with 0 for days without incidents."""
    spark = processed.sparkSession
    counts = counts_by(processed.where(F.col("start_time").isNotNull()), "day_name")
    return (_day_frame(spark).join(F.broadcast(counts), "day_name", "left")
            .select("day_name", "day_number",
                    F.coalesce("incidents", F.lit(0)).cast("long").alias("incidents"))
            .orderBy("day_number"))


def weekday_hour_counts(processed: DataFrame) -> DataFrame:
    """The full 7 x 24 grid of day and hour, 0 where no incident started."""
    spark = processed.sparkSession
    counts = (processed.where(F.col("start_time").isNotNull())
              .groupBy("day_name", "hour").agg(F.count(F.lit(1)).cast("long").alias("incidents")))
    names = F.array(*[F.lit(d) for d in DAY_NAMES])
    grid = spark.range(0, 7 * 24).select(
        F.element_at(names, (F.floor(F.col("id") / 24) + 1).cast("int")).alias("day_name"),
        (F.col("id") % 24).cast("int").alias("hour"),
        F.col("id").alias("_order"))
    # At most 168 rows: the count side is bounded by the grid itself.
    return (grid.join(F.broadcast(counts), ["day_name", "hour"], "left")
            .orderBy("_order")
            .select("day_name", "hour", F.coalesce("incidents", F.lit(0)).cast("long").alias("incidents")))


def closure_value_counts(df: DataFrame) -> DataFrame:
    return counts_by(df, "requires_road_closure")


def cause_zone_crosstab(df: DataFrame, k: int = 10) -> DataFrame:
    """Counts of the ``k`` most frequent causes by zone, zero cells included.

    Causes are ranked over all rows (null zones included).  The grid is every
    top cause and every zone present among rows with a top cause and a zone.
    The top list is at most ``k`` values, so it travels as a scalar subquery
    rather than through a cross join.
    """
    top = top_counts(df, "event_cause", k).select("event_cause")
    pairs = (df.where(F.col("zone").isNotNull())
             .join(F.broadcast(top), "event_cause", "left_semi")
             .groupBy("event_cause", "zone").agg(F.count(F.lit(1)).cast("long").alias("incidents")))
    causes_present = pairs.agg(F.array_sort(F.collect_set("event_cause")).alias("c"))
    zones = pairs.select("zone").distinct()
    grid = zones.select("zone", F.explode(causes_present.scalar()).alias("event_cause"))
    return (grid.join(pairs, ["event_cause", "zone"], "left")
            .select("event_cause", "zone", F.coalesce("incidents", F.lit(0)).cast("long").alias("incidents")))


def impact_category_counts(processed: DataFrame) -> DataFrame:
    return counts_by(processed, "impact_category")


def overview_kpis(df: DataFrame) -> DataFrame:
    """Total rows, distinct junctions and zones, and closures, in one aggregate."""
    return df.agg(
        F.count(F.lit(1)).cast("long").alias("total_incidents"),
        F.count_distinct("junction").cast("long").alias("junctions"),
        F.count_distinct("zone").cast("long").alias("zones"),
        F.count_if(F.col("requires_road_closure")).cast("long").alias("road_closures"),
    )


DIMENSIONS = ["event_type", "event_cause", "zone", "junction", "priority", "day_name", "month"]


def dimension_values(processed: DataFrame, dims=DIMENSIONS) -> DataFrame:
    """Distinct non-null values per selector dimension, as (dimension, value)."""
    long = processed.select(*dims).unpivot([], list(dims), "dimension", "value")
    return long.where(F.col("value").isNotNull()).distinct()


def mean_location(df: DataFrame) -> DataFrame:
    return df.agg(F.avg("latitude").alias("mean_latitude"), F.avg("longitude").alias("mean_longitude"))


def zone_peak_load(processed: DataFrame) -> DataFrame:
    """Two rows per zone, peak and off-peak, with counts and incidents per clock hour of the period."""
    peak = F.col("hour").isin(*SERVE_PEAK_HOURS)

    def period(name: str, inside: Column, hours: int) -> Column:
        incidents = F.count_if(inside)
        return F.struct(F.lit(name).alias("period"), incidents.alias("incidents"),
                        F.count_if(inside & F.col("requires_road_closure")).alias("closures"),
                        (incidents / hours).alias("incidents_per_clock_hour"))

    busy = len(SERVE_PEAK_HOURS)
    return (processed.where(F.col("zone").isNotNull()).groupBy("zone")
            .agg(F.array(period("peak", peak, busy), period("off-peak", ~peak, 24 - busy)).alias("periods"))
            .select("zone", F.inline("periods")))

"""How far each month's incidents differ from all earlier ones, feature by feature.

Categories are compared by the total variation distance: half the summed difference of a value's
shares on both sides.  That equals the summed excess of the month's shares, so only the values that
occur in a month are looked at.  Coordinates are compared by the greatest difference of the two
cumulative shares (the Kolmogorov-Smirnov statistic), which lies at, or just below, a value of the month.

Equal values of a month are counted before anything is shuffled.  Distinct coordinates are range-partitioned, and
each partition is cut into ranges of at most RANGE_VALUES values.  A range knows how many rows of each month lie
below it, so no task holds more than one range in Python.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CATEGORIES = ["event_type", "event_cause", "zone", "junction", "priority", "hour", "day_name", "requires_road_closure"]
COORDINATES = ["latitude", "longitude"]
#: Distinct values that are compared at once.
RANGE_VALUES = 20_000
RANKED = "feature string, month date, n long, own long, earlier_to long, earlier_below long"


def with_earlier(counts: DataFrame, *keys: str) -> DataFrame:
    """Counts ``n`` by keys and month, with the sum of all earlier months beside them."""
    before = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0)))


def category_drift(rows: DataFrame, months: DataFrame) -> DataFrame:
    """feature, month and drift of the text-like columns; null is a value of its own."""
    values = rows.select("month", *[F.col(c).cast("string").alias(c) for c in CATEGORIES]).unpivot(
        "month", CATEGORIES, "feature", "value")
    counts = with_earlier(values.groupBy("feature", "value", "month").agg(F.count("*").alias("n")), "feature", "value")
    excess = F.greatest(F.col("n") / F.col("month_rows") - F.col("earlier") / F.col("earlier_rows"), F.lit(0.0))
    return counts.join(months.where("earlier_rows > 0"), "month").groupBy("feature", "month").agg(
        F.least(F.sum(excess), F.lit(1.0)).alias("drift"))


def rank_in_range(part: pa.Table) -> pa.Table:
    """For each value of a month, the month's rows below it and the earlier months' rows up to and below it.

    Rows without a value carry what lies below the whole range.
    """
    part = part.sort_by("month")
    month, n = part["month"].to_numpy(), part["n"].to_numpy()
    carried = part["value"].is_null().to_numpy()
    place = np.unique(part["value"].to_numpy(), return_inverse=True)[1] + 1
    place[carried] = 0
    earlier, found = np.zeros(place.max() + 1, np.int64), np.zeros((3, len(n)), np.int64)
    for rows in np.split(np.arange(len(n)), np.flatnonzero(month[1:] != month[:-1]) + 1):
        here = place[rows]
        own = np.zeros_like(earlier)
        np.add.at(own, here, n[rows])
        to = np.cumsum(earlier)
        found[:, rows] = np.cumsum(own)[here - 1], to[here], to[here - 1]
        earlier += own
    ranked = pa.table({"feature": part["feature"], "month": part["month"], "n": part["n"],
                       "own": found[0], "earlier_to": found[1], "earlier_below": found[2]})
    return ranked.filter(pa.array(~carried))


def coordinate_drift(rows: DataFrame, range_values: int = RANGE_VALUES) -> DataFrame:
    """feature, month and drift of the coordinates, null and NaN left out."""
    values = rows.select("month", *[F.col(c).cast("double").alias(c) for c in COORDINATES]).unpivot(
        "month", COORDINATES, "feature", "value").where("value is not null and not isnan(value)")
    dealt = values.groupBy("feature", "value", "month").agg(F.count("*").alias("n")).repartitionByRange("feature", "value")
    place = F.dense_rank().over(Window.partitionBy("feature", "part").orderBy("value")) - 1
    # Ranges are numbered in the order of their values: the partition in the upper bits, its range in the lower ones.
    counts = dealt.withColumn("part", F.spark_partition_id().cast("long")).withColumn(
        "part", F.shiftleft("part", 32) + F.floor(place / range_values)).checkpoint()
    sizes = counts.groupBy("feature", "part", "month").agg(F.sum("n").alias("n"))
    # Every month gets a row in every range of its feature, so that counts can be carried over ranges without it.
    grid = sizes.select("feature", "month").distinct().join(sizes.select("feature", "part").distinct(), "feature")
    below = Window.partitionBy("feature", "month").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = grid.join(sizes, ["feature", "month", "part"], "left").select(
        "feature", F.lit(None).cast("double").alias("value"), "month", F.coalesce(F.sum("n").over(below), F.lit(0)).alias("n"), "part")
    ranked = counts.unionByName(carried).groupBy("feature", "part").applyInArrow(rank_in_range, RANKED)
    totals = with_earlier(sizes.groupBy("feature", "month").agg(F.sum("n").alias("n")), "feature").select(
        "feature", "month", F.col("n").alias("all_own"), F.col("earlier").alias("all_earlier")).where("earlier > 0")
    at = F.abs((F.col("own") + F.col("n")) / F.col("all_own") - F.col("earlier_to") / F.col("all_earlier"))
    under = F.abs(F.col("own") / F.col("all_own") - F.col("earlier_below") / F.col("all_earlier"))
    return ranked.join(totals, ["feature", "month"]).groupBy("feature", "month").agg(F.max(F.greatest(at, under)).alias("drift"))


def feature_drift(incidents: DataFrame) -> DataFrame:
    """Drift of every feature in each month but the first: 0 for equal shares, 1 for nothing in common.

    ``incidents`` are processed ones; those without a label or a start time are left out.  The drift of a
    coordinate is null where the month or all earlier ones lack it.
    """
    rows = incidents.where("requires_road_closure is not null and start_time is not null").select(
        *CATEGORIES, *COORDINATES, F.trunc(F.to_date("start_time"), "month").alias("month")).checkpoint()
    months = with_earlier(rows.groupBy("month").agg(F.count("*").alias("n")).withColumn("all", F.lit(0)), "all").select(
        "month", F.col("n").alias("month_rows"), F.col("earlier").alias("earlier_rows"))
    wanted = months.where("earlier_rows > 0").withColumn("feature", F.explode(F.array(*map(F.lit, CATEGORIES + COORDINATES))))
    found = category_drift(rows, months).unionByName(coordinate_drift(rows))
    return wanted.join(found, ["feature", "month"], "left").select(
        F.date_format("month", "yyyy-MM").alias("year_month"), "feature", "month_rows", "earlier_rows", "drift")

"""Bounded-memory summaries: distinct counts, heavy hitters and quantiles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

# Counters kept by the heavy-hitter sketch; estimates are off by at most about 3.5/10,000 of the rows.
HEAVY_HITTER_COUNTERS = 10_000


def approx_distinct_by(df: DataFrame, key: str, value: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null ``value`` per non-null ``key``."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.approx_count_distinct(value, rsd).cast("double").alias("approx_" + value + "s")))


def heavy_hitters(df: DataFrame, col: str, support: float = 0.01, slack: float = 0.1,
                  counters: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """Values holding at least ``support`` of all rows, with estimated counts, in one pass.

    A frequent-items sketch keeps a bounded number of counters for each task and merges them.
    A value is reported when its estimate reaches ``support x (1 - slack/2)`` of the rows, so
    every value at ``support`` is found and none below ``support x (1 - slack)`` is.
    """
    # No more values than this can reach the threshold.
    most = F.lit(math.ceil(1 / (support * (1 - slack))) + 1)
    found = df.agg(F.call_function("approx_top_k", F.col(col), most, F.lit(counters)).alias("top"),
                   F.count("*").alias("rows"))
    return (found.select("rows", F.explode("top").alias("top"))
            .where(F.col("top.item").isNotNull() & (F.col("top.count") >= F.col("rows") * (support * (1 - slack / 2))))
            .select(F.col("top.item").alias(col), F.col("top.count").cast("double").alias("approx_incidents")))

"""Closure-rate reports: risk scores, multipliers and rates by key.

The label counts as 1/0; null labels are skipped by the means but the rows
still count as incidents.  Rates are 100 times the mean, rounded half to even.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from roadsense.functions.rounding import round_even

LABEL = "requires_road_closure"


def label01(col: str = LABEL) -> Column:
    return F.col(col).cast("int")


def closure_pct(col: str = LABEL) -> Column:
    """100 x mean label, half-to-even to 2 places; null when no label is known."""
    return round_even(F.avg(label01(col)) * 100, 2)


def rate_by(df: DataFrame, keys: list[str], rate_name: str = "closure_rate_pct",
            with_counts: bool = True) -> DataFrame:
    """Incidents, closures and closure percentage per non-null combination of ``keys``."""
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    aggs = []
    if with_counts:
        aggs += [F.count(F.lit(1)).cast("long").alias("incidents"),
                 F.count_if(F.col(LABEL)).cast("long").alias("closures")]
    aggs.append(closure_pct().alias(rate_name))
    return df.where(cond).groupBy(*keys).agg(*aggs)


def zone_risk_scores(df: DataFrame) -> DataFrame:
    return rate_by(df, ["zone"], "risk_score", with_counts=False)


def junction_risk_scores(df: DataFrame) -> DataFrame:
    """Per junction; the score column keeps the label's name, as the report does."""
    return rate_by(df, ["junction"], LABEL, with_counts=False)


def top_by_score(scores: DataFrame, key: str, score: str, k: int = 10) -> DataFrame:
    """Highest scores first, ties by key ascending, null scores last."""
    return scores.orderBy(F.desc_nulls_last(score), F.asc(key)).limit(k)


def top_risk_zones(df: DataFrame, k: int = 10) -> DataFrame:
    return top_by_score(zone_risk_scores(df), "zone", "risk_score", k)


def top_risk_junctions(df: DataFrame, k: int = 10) -> DataFrame:
    scores = junction_risk_scores(df).withColumnRenamed(LABEL, "risk_score")
    return top_by_score(scores, "junction", "risk_score", k)


def zone_multipliers(df: DataFrame) -> DataFrame:
    """``1 + mean label`` per zone, to 2 places: the zone's resource scaling."""
    return (df.where(F.col("zone").isNotNull()).groupBy("zone")
            .agg(round_even(F.avg(label01()) + 1, 2).alias("zone_multiplier")))


def cause_closure_rates(df: DataFrame) -> DataFrame:
    return rate_by(df, ["event_cause"])


def zone_hour_closure_rates(processed: DataFrame) -> DataFrame:
    return rate_by(processed, ["zone", "hour"]).drop("closures")


def zone_monthly_trend(processed: DataFrame) -> DataFrame:
    with_month = processed.withColumn("year_month", F.date_format("start_time", "yyyy-MM"))
    return rate_by(with_month, ["zone", "year_month"])


def zone_impact_mix(processed: DataFrame) -> DataFrame:
    return (processed.where(F.col("zone").isNotNull() & F.col("impact_category").isNotNull())
            .groupBy("zone", "impact_category").agg(F.count(F.lit(1)).cast("long").alias("incidents")))


def junction_hotspot_trend(processed: DataFrame) -> DataFrame:
    """Closure rate per junction and month, and its change from the calendar month before."""
    month = F.trunc("start_time", "month")
    rates = (processed.where(F.col("junction").isNotNull() & F.col("start_time").isNotNull())
             .groupBy("junction", month.alias("month"))
             .agg(F.count("*").alias("incidents"), F.count_if(F.col(LABEL)).alias("closures"),
                  (100 * F.avg(label01())).alias("closure_rate_pct")))
    by_month = Window.partitionBy("junction").orderBy("month")
    previous = F.when(F.lag("month").over(by_month) == F.add_months("month", -1), F.lag("closure_rate_pct").over(by_month))
    change = F.col("closure_rate_pct") - F.col("previous_rate_pct")
    return rates.withColumn("previous_rate_pct", previous).select(
        "junction", F.date_format("month", "yyyy-MM").alias("year_month"), "incidents", "closures", "closure_rate_pct",
        "previous_rate_pct", change.alias("change_pct_points"), (change > 0).alias("getting_worse"))

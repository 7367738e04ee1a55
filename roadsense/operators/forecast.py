"""Hourly forecasts for a week ahead, from the same hours of earlier weeks.

The expected count of a zone and hour of the week is a mean over earlier weeks, in which older weeks
may count less, drawn towards what the zone's size and the city's weekly rhythm suggest.  How
fast weeks fade and how strongly to draw is chosen by forecasting the last weeks of the history from what
came before them.
"""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import DataFrame, Window, functions as F

WEEK_HOURS = 168
#: Weight of a week against the one after it, and weight of the shared rhythm.
FADES, PULLS = (0.8, 0.9, 0.97, 1.0), (0.0, 0.3, 0.6, 0.9)
DEFAULT = (1.0, 0.6)
#: Weeks that are forecast to choose between these.
TRIAL_WEEKS = 4


def hourly_counts(incidents: DataFrame, group: str = "zone") -> DataFrame:
    """Incidents per group, day and hour of their start; rows without either are left out."""
    known = incidents.where(F.col(group).isNotNull() & F.col("start_time").isNotNull())
    return known.groupBy(group, F.to_date("start_time").alias("day"), F.hour("start_time").alias("hour")).agg(
        F.count("*").alias("n"))


def forecast_week(counts: DataFrame, first_day: dt.date, group: str = "zone") -> DataFrame:
    """Expected incidents of every group in ``counts`` for the 168 hours from ``first_day`` on.

    Only counts of earlier days are used.  Output: the group, hour_start and forecast_incidents.
    """
    before = F.datediff(F.lit(first_day), "day")
    history = counts.where(before > 0).withColumns({
        "age": F.ceil(before / 7).cast("int"), "slot": F.pmod(-before, F.lit(7)) * 24 + F.col("hour")})
    oldest = history.agg(F.max(before)).first()[0] or 0
    weeks = max(1, oldest // 7)  # what is left of an incomplete first week is not used
    trials = min(TRIAL_WEEKS, weeks - 1)

    # Week 0 is the one to forecast; weeks 1, 2, ... before it are forecast on trial.
    seen = history.where(F.col("age") <= weeks).withColumn("week", F.explode(F.sequence(F.lit(0), F.least("age", F.lit(trials)))))
    past = F.col("age") > F.col("week")
    totals = {fade: F.get(F.array(*(F.lit(float(sum(fade ** i for i in range(weeks - week)))) for week in range(trials + 1))),
                          F.col("week")) for fade in FADES}
    means = seen.groupBy(group, "week", "slot").agg(
        F.sum(F.when(~past, F.col("n"))).alias("actual"),
        *(F.sum(F.when(past, F.col("n") * F.pow(F.lit(fade), F.col("age") - F.col("week") - 1))).alias(f"sum{i}")
          for i, fade in enumerate(FADES)))
    grid = (counts.select(group).distinct().withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(trials))))
            .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1)))))
    filled = grid.join(means, [group, "week", "slot"], "left").select(
        group, "week", "slot", F.coalesce("actual", F.lit(0)).alias("actual"),
        *(F.coalesce(F.col(f"sum{i}") / totals[fade], F.lit(0.0)).alias(f"mean{i}") for i, fade in enumerate(FADES)))

    rhythm = filled.groupBy("week", "slot").agg(*(F.sum(f"mean{i}").alias(f"all{i}") for i in range(len(FADES))))
    city = Window.partitionBy("week")
    rhythm = rhythm.select("week", "slot", *(F.coalesce(F.try_divide(f"all{i}", F.avg(f"all{i}").over(city)), F.lit(0.0)).alias(f"share{i}")
                                             for i in range(len(FADES))))
    own = Window.partitionBy(group, "week")
    ready = filled.join(F.broadcast(rhythm), ["week", "slot"]).withColumns(  # 168 rows a week
        {f"level{i}": F.avg(f"mean{i}").over(own) for i in range(len(FADES))})

    def expected(fade: int, pull: float):
        return (1 - pull) * F.col(f"mean{fade}") + pull * F.col(f"level{fade}") * F.col(f"share{fade}")

    choices = list(product(range(len(FADES)), PULLS))
    best = (FADES.index(DEFAULT[0]), DEFAULT[1])
    if trials:
        errors = ready.where("week > 0").agg(*(F.sum(F.pow(expected(*c) - F.col("actual"), 2)) for c in choices)).first()
        if errors[0] is not None:
            best = min(zip(errors, choices, strict=True))[1]
    start = F.expr(f"timestamp_ntz'{first_day} 00:00:00' + make_dt_interval(0, slot)")
    return ready.where("week = 0").select(group, start.alias("hour_start"), expected(*best).alias("forecast_incidents"))


def compare_forecast(forecast: DataFrame, counts: DataFrame, group: str = "zone") -> DataFrame:
    """The forecast with the incidents that happened beside it."""
    hour = F.expr("cast(day as timestamp_ntz) + make_dt_interval(0, hour)")
    actual = counts.select(group, hour.alias("hour_start"), F.col("n").alias("actual_incidents"))
    return forecast.join(actual, [group, "hour_start"], "left").select(
        group, "hour_start", F.coalesce("actual_incidents", F.lit(0)).alias("actual_incidents"), "forecast_incidents")

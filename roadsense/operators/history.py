"""What was known about a place when an incident was reported: its recent incidents and closures.

Only reports made before count, so a model that learns from these columns sees no future.  Each
report stands for its incident from its own instant until the incident's next report, or until it
is too old.  It adds one to the running counts of its junction and zone when that time starts and
takes it away when it ends, which avoids comparing incidents with each other.  Running counts are
summed per place and day and then carried over days, so that a busy place is not left to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from roadsense.operators.features import KEYS, LABEL

PLACES = ["junction", "zone"]
HISTORY_HOURS = 720
HOUR = 3_600_000_000  # microseconds


def _place_steps(reports: DataFrame) -> DataFrame:
    """Per report and place two steps of the running counts: one at the report, one where its time ends."""
    closed = F.coalesce(F.col(LABEL).cast("long"), F.lit(0))
    own = F.col("earlier")
    places = F.array(*[F.struct(
        F.lit(place).alias("kind"), F.col(place).alias("place"), (own[place] == F.col(place)).alias("own_here")) for place in PLACES])
    rows = reports.select(*KEYS, "at", "until", closed.alias("closed"), "earlier", F.explode(places).alias("p"))
    own_here = F.coalesce(F.col("p.own_here"), F.lit(False)).cast("long")
    steps = F.array(
        F.struct(F.col("at").alias("at"), F.lit(1).alias("step"), F.lit(True).alias("report")),
        F.struct(F.col("until").alias("at"), F.lit(-1).alias("step"), F.lit(False).alias("report")))
    rows = rows.select(
        *KEYS, "p.kind", "p.place", "closed", own_here.alias("own_incidents"),
        (own_here * F.coalesce(own[LABEL].cast("long"), F.lit(0))).alias("own_closures"), F.explode(steps).alias("s"))
    return rows.select(
        *KEYS, "kind", "place", "own_incidents", "own_closures", "s.at", "s.report", F.floor(F.col("s.at") / (24 * HOUR)).alias("day"),
        F.col("s.step").cast("long").alias("incidents"), (F.col("s.step") * F.col("closed")).alias("closures"))


def closure_history(incidents: DataFrame, hours: int = HISTORY_HOURS) -> DataFrame:
    """Incidents and closures at the junction and in the zone of each report, in the ``hours`` before it.

    ``incidents`` holds each report once.  Other incidents count with their latest report before that
    instant, if it is recent enough.  Counts are null where the junction or zone is.
    """
    versions = Window.partitionBy("incident_id").orderBy("reported_at")
    at = F.unix_micros("reported_at")
    last = at + hours * HOUR
    earlier = F.lag(F.struct(last.alias("last"), *PLACES, LABEL)).over(versions)
    reports = incidents.select(*KEYS, *PLACES, LABEL, at.alias("at"), F.least(F.lead(at).over(versions), last).alias("until"),
                               earlier.alias("earlier"))
    # The incident's own earlier report is left out again where it still counts.
    reports = reports.withColumn("earlier", F.when(F.col("earlier.last") >= F.col("at"), F.col("earlier")))
    steps, counts = _place_steps(reports), ["incidents", "closures"]
    key = ["kind", "place", "day"]
    days = Window.partitionBy("kind", "place").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = steps.where("place is not null").groupBy(key).agg(*[F.sum(c).alias(c) for c in counts]).select(
        *key, *[F.sum(c).over(days).alias(f"carried_{c}") for c in counts])
    so_far = Window.partitionBy(key).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = steps.select("*", *[F.sum(c).over(so_far).alias(f"day_{c}") for c in counts]).where("report").join(carried, key, "left")

    def total(kind: str, count: str):
        known = F.coalesce(f"carried_{count}", F.lit(0)) + F.coalesce(f"day_{count}", F.lit(0)) - F.col(f"own_{count}")
        return F.max(F.when((F.col("kind") == kind) & F.col("place").isNotNull(), known)).alias(f"{kind}_{count}")

    return found.groupBy(KEYS).agg(*[total(kind, count) for kind in PLACES for count in counts])

"""Cleaning the raw incident log into the processed incident table.

Rows equal in every column are one delivery; revisions (same incident, other
values) stay.  Column roles are bound by name from the fixed schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from roadsense.functions.calendar import day_name_of, hour_of, month_name_of
from roadsense.functions.rules import impact_category, impact_score
from roadsense.functions.timeparse import parse_start_time

COPY_KEY = ["incident_id", "reported_at"]
PROCESSED_EXTRA = ["hour", "day_name", "month", "impact_score", "impact_category"]


def dedup_rows(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows that are copies of one delivery count once.

    With ``columns``, only these and the copy key are read and shuffled: rows of the
    log that are equal in incident_id and reported_at are copies.  Otherwise rows equal
    in every column are.  Whole rows are dealt by the key first: copies are few, so dropping them before the shuffle,
    too, would only hold all rows of a task in memory.
    """
    if columns is not None:
        return log.select(*dict.fromkeys([*COPY_KEY, *columns])).distinct()
    return log.repartition(*COPY_KEY).distinct()


def prepare_incidents(log: DataFrame, truthy: bool = False, dedup: bool = True) -> DataFrame:
    """Deduplicate, parse start times, add calendar fields and impact scores.

    ``start_time`` becomes ``timestamp_ntz`` (null for anything that is not
    exactly ``yyyy-MM-dd HH:mm:ss`` naming a real time); ``hour``, ``day_name``
    and ``month`` follow it.  ``impact_score`` uses the cause keywords and the
    closure bonus (see :func:`roadsense.functions.rules.impact_score`).
    """
    d = dedup_rows(log) if dedup else log
    ts = parse_start_time("start_time")
    cols = [ts.alias("start_time") if c == "start_time" else F.col(c) for c in d.columns]
    out = d.select(*cols)
    score = impact_score("event_cause", "requires_road_closure", truthy=truthy)
    return out.select(
        "*",
        hour_of("start_time").cast("int").alias("hour"),
        day_name_of("start_time").alias("day_name"),
        month_name_of("start_time").alias("month"),
        score.alias("impact_score"),
    ).withColumn("impact_category", impact_category("impact_score"))


def normalize_columns(df: DataFrame) -> DataFrame:
    """Column names with surrounding spaces removed and lower-cased."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


def bind_columns(log: DataFrame, mapping: dict[str, str], schema: StructType) -> DataFrame:
    """The columns of another log under the names, types and order of ``schema``.

    ``mapping`` says for each column of ``schema`` which of the log's columns holds it.  Names match
    without regard to case and surrounding spaces; unmapped columns are left out.  Nothing is guessed:
    a column that is not mapped, mapped twice, or not exactly once in the log raises a ValueError.
    """
    held = [c.strip().lower() for c in log.columns]
    wanted = {name: column.strip().lower() for name, column in mapping.items()}
    for name in [*schema.names, *wanted]:
        column = wanted.get(name)
        if name not in schema.names:
            raise ValueError(f"the mapping names {name}, which is no column of the table")
        if column is None:
            raise ValueError(f"the mapping leaves out {name}")
        if list(wanted.values()).count(column) > 1:
            raise ValueError(f"the mapping uses {mapping[name]} more than once")
        if held.count(column) != 1:
            raise ValueError(f"the log holds {mapping[name]} {held.count(column)} times, not once")
    by_place = log.toDF(*map(str, range(len(held))))
    return by_place.select(*[F.col(str(held.index(wanted[f.name]))).cast(f.dataType).alias(f.name) for f in schema])


def table_profile(log: DataFrame) -> DataFrame:
    """Raw rows, rows left after exact duplicates are removed, and the column list.

    One shuffle: rows grouped on every column give the distinct rows with
    their multiplicities, whose sum is the raw count.
    """
    names = [c.strip().lower() for c in log.columns]
    per_row = log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("raw_rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    ).select(
        "raw_rows", "distinct_rows",
        F.lit(len(names)).cast("int").alias("column_count"),
        F.array(*[F.lit(n) for n in names]).alias("column_names"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Null count per column, in one pass, as (column_name, null_count) rows."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in df.columns])
    return counts.unpivot([], df.columns, "column_name", "null_count")

"""The current-incident table: the latest report of every incident.

A merge folds a batch of log rows into the table by incident_id; the row with
the later ``reported_at`` wins.  The table keeps, per incident, the set of
``reported_at`` values seen, so ``version_count`` is exact and applying a
batch twice, or batches in any order, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from roadsense.sources.parted import PART, PartedTable
from roadsense.sources.tables import INCIDENT_COLUMNS, INCIDENT_LOG_SCHEMA

VERSIONS_COLUMN = "seen_versions"
#: Tasks that may share one bucket of the table in a merge, and so its files.
BUCKET_SLICES = 4


def to_version_rows(batch: DataFrame) -> DataFrame:
    """Log rows as table rows: each carries the one version it represents."""
    return batch.select(*INCIDENT_COLUMNS, F.array(F.col("reported_at")).alias(VERSIONS_COLUMN))


def merge_versions(current: DataFrame | None, batch: DataFrame, bucket: Column | None = None) -> DataFrame:
    """Fold ``batch`` (log rows) into ``current`` (table rows); whole rows are shuffled once.

    With ``bucket``, an expression over incident_id, the rows are dealt out by it and keep it as the column PART.
    They can then be written in buckets without a second shuffle.

    Rows equal in incident_id and reported_at are copies, so the latest row is
    unique; ``max_by`` on the whole row keeps it and the version sets union.
    """
    incoming = to_version_rows(batch)
    rows = incoming if current is None else current.select(*INCIDENT_COLUMNS, VERSIONS_COLUMN).unionByName(incoming)
    others = [c for c in INCIDENT_COLUMNS if c != "incident_id"]
    dealt = []
    if bucket is not None:
        dealt = [PART, "slice_of_part"]
        own_slice = F.pmod(F.hash("incident_id"), F.lit(BUCKET_SLICES))
        rows = rows.withColumns(dict(zip(dealt, (bucket, own_slice), strict=True))).repartition(*dealt)
    merged = rows.groupBy(*dealt, "incident_id").agg(
        F.max_by(F.struct(*others), F.col("reported_at")).alias("_row"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(VERSIONS_COLUMN)))).alias(VERSIONS_COLUMN))
    return merged.select("incident_id", *[F.col(f"_row.{c}").alias(c) for c in others], VERSIONS_COLUMN, *dealt[:1])


def current_view(table: DataFrame) -> DataFrame:
    """The published shape: the 13 log columns and ``version_count``."""
    return table.select(*INCIDENT_COLUMNS, F.size(VERSIONS_COLUMN).cast("int").alias("version_count"))


class CurrentIncidentTable:
    """A stored table of current incidents, updated batch by batch in hash buckets of incident_id.

    A batch rewrites only the buckets of its incidents.  Choose ``buckets`` for a bucket of about
    1 GB at the table's expected size; it can't change later.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 16):
        self.table = PartedTable(spark, path, F.pmod(F.xxhash64("incident_id"), F.lit(buckets)))

    def apply(self, batch: DataFrame) -> list[str]:
        """Merge one batch of log rows; returns the buckets that were rewritten."""
        return self.table.merge(batch, lambda current, rows: merge_versions(current, rows, self.table.part))

    def read(self) -> DataFrame:
        rows = self.table.read()
        if rows is None:
            rows = to_version_rows(self.table.spark.createDataFrame([], INCIDENT_LOG_SCHEMA))
        return current_view(rows)

"""A Parquet table in parts, of which a merge rewrites only those that its rows fall in.

An expression over the key says which part a row belongs to.  Each merge writes the parts it
touches to a new folder, then a manifest that names the current folder of every part, and last an
empty marker.  Readers follow the manifest of the highest marker, so they always see a whole merge
or none of it, and an interrupted one leaves the table as it was.  Nothing is deleted or renamed.
One writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession

PART = "part_of_key"


class PartedTable:
    def __init__(self, spark: SparkSession, path: str, part: Column):
        """``part`` must have few distinct values, none null, and stay the same over the table's life."""
        self.spark, self.path, self.part = spark, path.rstrip("/"), part

    def _hadoop(self, path: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _last(self) -> str | None:
        """Name of the last complete merge."""
        fs, folder = self._hadoop(f"{self.path}/_commits")
        return max((f.getPath().getName() for f in fs.listStatus(folder)), default=None) if fs.exists(folder) else None

    def parts(self) -> dict[str, str]:
        """The folder of each part."""
        last = self._last()
        if last is None:
            return {}
        noted = json.loads(self.spark.read.text(f"{self.path}/_manifests/{last}").first()[0])
        if noted["part"] != str(self.part):
            raise ValueError(f"{self.path} is kept in parts by {noted['part']}, not {self.part}")
        return noted["folders"]

    def read(self, only: list[str] | None = None) -> DataFrame | None:
        """The table, or some of its parts; None if there are no rows."""
        paths = [folder for part, folder in self.parts().items() if only is None or part in only]
        return self.spark.read.parquet(*(f"{self.path}/{p}" for p in paths)) if paths else None

    def merge(self, rows: DataFrame, fold: Callable[[DataFrame | None, DataFrame], DataFrame]) -> list[str]:
        """Replace the parts that ``rows`` fall in by ``fold(their current rows, rows)``; returns these parts.

        ``fold`` may change and add rows of these parts, but drop none of their keys.  If it deals them out by part
        itself, it leaves the column PART in them, and they are written as they lie.
        """
        last, folders = self._last(), self.parts()
        rows = rows.persist(StorageLevel.DISK_ONLY)
        touched = sorted(str(r[0]) for r in rows.select(self.part).distinct().collect())
        if touched:
            name = f"{int(last.split('-')[0]) + 1 if last else 0:012d}-{uuid.uuid4().hex}"
            merged = fold(self.read(touched), rows)
            if PART not in merged.columns:
                merged = merged.withColumn(PART, self.part).hint("rebalance", PART)
            merged.write.mode("errorifexists").partitionBy(PART).parquet(f"{self.path}/{name}")
            folders |= {part: f"{name}/{PART}={part}" for part in touched}
            fs, manifest = self._hadoop(f"{self.path}/_manifests/{name}")
            out = fs.create(manifest, False)
            out.write(bytearray(json.dumps({"part": str(self.part), "folders": folders}).encode()))
            out.close()
            fs.create(self._hadoop(f"{self.path}/_commits/{name}")[1], False).close()
        rows.unpersist()
        return touched

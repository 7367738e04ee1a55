"""Round-by-round materialisation for iterative jobs.

Iterative jobs (route search, connected components) cut their lineage every
round by writing the state as Parquet under a fresh folder of their own and
reading it back.  Once a newer round is written, older rounds this same run
wrote are removed, so disk use stays at about two rounds however many rounds
the job takes.  The final round is kept: the returned DataFrame reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadsense.session import fresh_dir


class RoundStore:
    def __init__(self, spark: SparkSession, purpose: str, keep: int = 1):
        self.spark = spark
        self.root = fresh_dir(spark, purpose)
        self.keep = keep
        self._written: list[str] = []
        self._count = 0

    def _delete(self, path: str) -> None:
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(p, True)

    def save(self, df: DataFrame, name: str = "round") -> DataFrame:
        """Write ``df`` as the next round and return it read back (no lineage)."""
        path = f"{self.root}/{name}-{self._count:05d}"
        self._count += 1
        df.write.mode("errorifexists").parquet(path)
        out = self.spark.read.parquet(path)
        if name == "round":
            self._written.append(path)
            while len(self._written) > self.keep:
                self._delete(self._written.pop(0))
        self._last_path = path
        return out

    def save_with_path(self, df: DataFrame, name: str) -> tuple[DataFrame, str]:
        """Write ``df`` (never removed automatically) and return it with its path."""
        out = self.save(df, name)
        return out, self._last_path

    def discard(self, path: str) -> None:
        """Remove a folder this store wrote in this run; other paths are refused."""
        if not path.startswith(self.root + "/"):
            raise ValueError("a round store only removes what it wrote")
        self._delete(path)

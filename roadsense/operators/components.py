"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsense.operators.iterate import RoundStore


def connected(links: DataFrame, store: RoundStore) -> DataFrame:
    """Smallest reachable id of every linked id: columns id and root.

    ``links`` has the columns a and b, numbers or names.  Alternating star contraction: each
    vertex first hands its larger neighbours, then its smaller ones, to the smallest
    vertex it sees, so long chains shrink in few rounds.  Every round is written and
    read back, which cuts the lineage.  The smallest neighbours are joined without a broadcast,
    so what passes through the driver doesn't grow with the vertices.
    """
    state = store.save(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .distinct())
    before = None
    while True:
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return state.select(F.col("a").alias("id"), F.col("b").alias("root")).union(
                state.select("b", "b").distinct())
        before = now
        both = state.union(state.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = both.join(lowest.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest.hint("merge"), "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        state = store.save(smaller.where("a <> b").distinct())

"""Synthetic minority oversampling (SMOTE) on the encoded training rows.

Distances are Euclidean in the encoded space: one-hot categoricals and
unscaled numerics.  Two rows whose category differs in a column are
sqrt(2) apart in that column's one-hot block, so the squared distance is
``2 x (differing categoricals) + sum of squared numeric differences``; it is
computed from category codes without building the wide vectors.

Neighbour search is exact.  Rows are sorted and cut into tiles, whose outlines (the least and greatest
value of every column) are broadcast.  A row first searches its own tile.  The distances found there rule
out all tiles that lie farther away as a whole, and it searches the rest.  A task compares two tiles at
a time, so its memory is bounded.

Each minority row is a base for an equal share of the synthetic rows (the
remainder goes to the first rows in seeded-hash order).  A synthetic row is
``x + u (n - x)`` for its base ``x``, one of the base's k neighbours ``n``
and ``u`` uniform in [0, 1), both drawn from a hash of (row, replica, seed).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, Window, functions as F

from roadsense.operators.features import rank_by_hash

TILE_ROWS = 4096
#: Pairs of rows that a task compares at once; they fit the processor's cache.
PAIRS_AT_ONCE = 100_000


def nearest_in_tile(asking: pa.Table, tile: pa.Table, k: int, cat_cols: list[str], num_cols: list[str]) -> pa.Table:
    """The ``k`` nearest other rows of a tile for each asking row, equal distances by rank."""
    tile = tile.sort_by("_rank")
    own, other = asking["_rank"].to_numpy(), tile["_rank"].to_numpy()
    cats = [[t[c].to_numpy().astype(np.int32) for t in (asking, tile)] for c in cat_cols]
    nums = [[t[c].to_numpy().astype(float) for t in (asking, tile)] for c in num_cols]
    found = [np.zeros((3, 0))]
    step = max(1, PAIRS_AT_ONCE // max(len(other), 1))
    for i in range(0, len(own), step):
        some = slice(i, i + step)
        differing = np.zeros((len(own[some]), len(other)), np.uint8)
        for x, n in cats:
            differing += x[some, None] != n
        d2 = 2.0 * differing
        for x, n in nums:
            gap = x[some, None] - n
            gap *= gap
            d2 += gap
        d2[own[some, None] == other] = np.inf
        last = np.partition(d2, k - 1, axis=1)[:, k - 1:k] if len(other) > k else np.inf
        row, near = np.nonzero((d2 <= last) & np.isfinite(d2))
        order = np.lexsort((near, d2[row, near], row))
        row, near = row[order], near[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        row, near = row[best], near[best]
        found.append(np.stack([row + i, near, d2[row, near]]))
    row, near, d2 = np.concatenate(found, axis=1)
    return pa.table({"qid": own[row.astype(np.int64)], "nid": other[near.astype(np.int64)], "d2": d2})


def tiles_within(rows: np.ndarray, worst: np.ndarray, low: np.ndarray, high: np.ndarray, n_cats: int) -> np.ndarray:
    """Whether each tile (column) may hold a row no farther than ``worst`` from each row."""
    least = np.zeros((len(rows), len(low)))
    for i in range(rows.shape[1]):
        gap = np.maximum(0, np.maximum(low[:, i] - rows[:, i, None], rows[:, i, None] - high[:, i]))
        least += 2.0 * (gap > 0) if i < n_cats else gap * gap
    return least * (1 - 1e-9) <= worst[:, None]


def minority_neighbours(minority: DataFrame, cat_cols, num_cols, k: int = 5,
                        tile_rows: int = TILE_ROWS) -> DataFrame:
    """Exact k nearest minority neighbours (qid, nid, d2, pos) of every ranked row.

    ``minority`` needs ``_rank`` (1..P), the category code columns and the
    numeric columns.  ``tile_rows`` is a power of two.
    """
    cats, nums = list(cat_cols), list(num_cols)
    cols = [*cats, *nums]
    order = [*nums, *cats]
    # These ids number the rows of a partition, whose own number is in the upper bits.
    rows = (minority.select("_rank", *cols).repartitionByRange(*order).sortWithinPartitions(*order)
            .withColumn("tile", F.monotonically_increasing_id()).checkpoint()
            .withColumn("tile", F.shiftright("tile", tile_rows.bit_length() - 1)))
    outlines = rows.groupBy("tile").agg(*[f(c).cast("double").alias(f"{f.__name__} {c}") for f in (F.min, F.max) for c in cols]).toArrow()
    low, high = (np.stack([outlines[f"{side} {c}"].to_numpy() for c in cols], 1) for side in ("min", "max"))
    shared = minority.sparkSession.sparkContext.broadcast((outlines["tile"].to_numpy(), low, high))

    def other_tiles(worst: pa.Array, *columns: pa.Array) -> pa.Array:
        tiles, low, high = shared.value
        values = np.stack([c.to_numpy() for c in columns], 1)
        row, tile = np.nonzero(tiles_within(values, worst.to_numpy(), low, high, len(cats)))
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(values) + 1)), pa.int32()), pa.array(tiles[tile]))

    def search(visits: DataFrame) -> DataFrame:
        asking = visits.select("_rank", *cols, F.col("tile").alias("of"), F.col("visited").alias("to"))
        pairs = visits.select(F.col("tile").alias("asked_by"), F.col("visited").alias("tile")).distinct()
        tiles = rows.join(pairs, "tile").select("_rank", *cols, "asked_by", "tile").toDF("_rank", *cols, "asked_by", "asked")
        return asking.groupBy("of", "to").cogroup(tiles.groupBy("asked_by", "asked")).applyInArrow(
            lambda q, r: nearest_in_tile(q, r, k, cats, nums), "qid long, nid long, d2 double")

    near = search(rows.withColumn("visited", F.col("tile"))).checkpoint()
    worst = near.groupBy(F.col("qid").alias("_rank")).agg(F.when(F.count("*") == k, F.max("d2")).alias("worst"))
    reached = F.arrow_udf(other_tiles, "array<long>")("worst", *[F.col(c).cast("double") for c in cols])
    others = (rows.join(worst, "_rank", "left").withColumn("worst", F.coalesce("worst", F.lit(math.inf)))
              .withColumn("visited", F.explode(reached)).where("visited <> tile").checkpoint())
    w = Window.partitionBy("qid").orderBy("d2", "nid")
    return near.unionByName(search(others)).withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= k)


def _unit(h):
    """A hash as a uniform double in [0, 1)."""
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def synthetic_rows(minority: DataFrame, neighbours: DataFrame, n_synthetic: int,
                   cat_cols, num_cols, cat_sizes, seed: int = 42) -> DataFrame:
    """``n_synthetic`` interpolated rows as a ``features`` vector column.

    ``cat_sizes`` are the one-hot widths of the categoricals, in vector order;
    the numerics follow them, as in the assembled training vectors.
    """
    p = minority.count()
    if p == 0 or n_synthetic <= 0:
        return minority.sparkSession.createDataFrame([], "features vector")
    per, extra = divmod(n_synthetic, p)
    k_have = neighbours.groupBy("qid").agg(F.count(F.lit(1)).alias("kn"))
    base = (minority.join(k_have, minority["_rank"] == k_have["qid"])
            .withColumn("copies", F.lit(per) + F.when(F.col("_rank") <= extra, 1).otherwise(0))
            .where(F.col("copies") > 0)
            .withColumn("replica", F.explode(F.sequence(F.lit(1), F.col("copies")))))
    base = base.withColumn("pos", (F.pmod(F.xxhash64("_rank", "replica", F.lit(seed)), F.col("kn")) + 1).cast("int")) \
               .withColumn("u", _unit(F.xxhash64("_rank", "replica", F.lit(seed + 1))))
    pick = neighbours.select(F.col("qid").alias("_rank"), "pos", "nid")
    other = minority.select(F.col("_rank").alias("nid"),
                            *[F.col(c).alias(f"n_{c}") for c in [*cat_cols, *num_cols]])
    pairs = base.join(pick, ["_rank", "pos"]).join(other, "nid")
    offsets = []
    o = 0
    for size in cat_sizes:
        offsets.append(o)
        o += size
    total = o + len(num_cols)
    ncat = len(cat_cols)

    @F.udf(VectorUDT())
    def interpolate(xs, ns, u):
        entries: dict[int, float] = {}
        for i in range(ncat):
            a, b = int(xs[i]), int(ns[i])
            if a == b:
                entries[offsets[i] + a] = 1.0
            else:
                entries[offsets[i] + a] = 1.0 - u
                entries[offsets[i] + b] = u
        for j in range(len(num_cols)):
            x, n = xs[ncat + j], ns[ncat + j]
            v = x + u * (n - x)
            if v != 0.0:
                entries[o + j] = v
        keys = sorted(entries)
        return SparseVector(total, keys, [entries[kk] for kk in keys])

    xs = F.array(*[F.col(c).cast("double") for c in [*cat_cols, *num_cols]])
    ns = F.array(*[F.col(f"n_{c}").cast("double") for c in [*cat_cols, *num_cols]])
    return pairs.select(interpolate(xs, ns, F.col("u")).alias("features"))


def smote_counts(n_majority: int, n_minority: int) -> int:
    """Synthetic rows needed to balance the classes."""
    return max(0, n_majority - n_minority)


def rank_minority(rows: DataFrame, key_cols, seed: int = 42) -> DataFrame:
    """Give minority rows a dense 1..P id in seeded-hash order."""
    return rank_by_hash(rows.withColumn("_all", F.lit(True)), "_all", key_cols, seed).drop("_all")

"""Closure-model inputs: the feature table, the stratified split and fill values."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from roadsense.functions.calendar import TRAIN_PEAK_HOURS, peak_flag, weekend_flag

LABEL = "requires_road_closure"
KEYS = ["incident_id", "reported_at"]
CATEGORICAL = ["event_type", "event_cause", "zone", "junction", "priority", "day_name", "month"]
NUMERIC = ["hour", "latitude", "longitude", "is_weekend", "is_peak_hour"]
FEATURES = ["event_type", "event_cause", "zone", "junction", "priority", "hour", "day_name",
            "month", "latitude", "longitude", "is_weekend", "is_peak_hour"]
SPLIT_SEED = 42
TEST_SHARE = 0.2
# Hash buckets used to rank rows without sending a class to one task.
RANK_BUCKETS = 64


def require_columns(df: DataFrame, columns, what: str = "input") -> None:
    """Fail early when a feature or label column is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")


def add_flags(processed: DataFrame, peak_hours=TRAIN_PEAK_HOURS, trim_day: bool = False) -> DataFrame:
    """Every row with its weekend and peak-hour flags, labelled or not."""
    require_columns(processed, [c for c in FEATURES if c not in ("is_weekend", "is_peak_hour")])
    return processed.withColumns({"is_weekend": weekend_flag("day_name", trim=trim_day),
                                  "is_peak_hour": peak_flag("hour", peak_hours)})


def closure_features(processed: DataFrame, peak_hours=TRAIN_PEAK_HOURS, trim_day: bool = False,
                     keep_all: bool = False) -> DataFrame:
    """Labelled rows with the twelve features; flags derived from day and hour.

    Nothing is filled or trimmed here (``trim_day`` only affects the weekend
    flag).  With ``keep_all`` every input column is carried along.
    """
    require_columns(processed, [LABEL])
    rows = add_flags(processed.where(F.col(LABEL).isNotNull()), peak_hours, trim_day)
    if keep_all:
        return rows
    return rows.select(*KEYS, *FEATURES, LABEL)


def hash_key(cols, seed: int = SPLIT_SEED) -> Column:
    """A 64-bit hash of the row key and the seed: the row's random order."""
    return F.xxhash64(*[F.col(c) for c in cols], F.lit(seed))


def rank_by_hash(df: DataFrame, class_col: str, key_cols, seed: int = SPLIT_SEED,
                 buckets: int = RANK_BUCKETS) -> DataFrame:
    """Add ``_rank`` (1-based) within each class in the order of the seeded hash.

    Rows are placed in range buckets of the hash, ranked inside each (class,
    bucket) and shifted by the sizes of the earlier buckets, so no class is
    ever ranked by a single task.
    """
    h = hash_key(key_cols, seed)
    # Top bits of the hash, shifted to 0..buckets-1: buckets follow hash order.
    shift = 64 - int(math.log2(buckets))
    with_h = df.withColumn("_h", h).withColumn(
        "_b", (F.shiftright("_h", shift) + F.lit(buckets // 2)).cast("int"))
    sizes = with_h.groupBy(class_col, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(class_col).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(class_col, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = Window.partitionBy(class_col, "_b").orderBy("_h", *key_cols)
    ranked = with_h.withColumn("_local", F.row_number().over(local))
    return (ranked.join(F.broadcast(offsets), [class_col, "_b"])
            .withColumn("_rank", F.col("_off") + F.col("_local"))
            .drop("_h", "_b", "_off", "_local"))


def first_by_hash(df: DataFrame, key_cols, n: int, seed: int = SPLIT_SEED) -> DataFrame:
    """The ``n`` rows that come first in the order of the seeded hash.

    Rows are counted by the upper bits of their hash first, so that only little more than ``n`` are sorted.
    """
    part, seen, last = F.shiftright(hash_key(key_cols, seed), 52), 0, 0
    for last, size in sorted(map(tuple, df.groupBy(part.alias("part")).count().collect())):
        seen += size
        if seen >= n:
            break
    return df.where(part <= last).withColumn("_h", hash_key(key_cols, seed)).orderBy("_h", *key_cols).limit(n).drop("_h")


def split_quotas(n_neg: int, n_pos: int, test_share: float = TEST_SHARE) -> tuple[int, int]:
    """Hold-out rows per class: ceil(share x n) shared by largest remainder."""
    n = n_neg + n_pos
    test = math.ceil(test_share * n - 1e-9)
    if n == 0:
        return 0, 0
    exact = [test * n_neg / n, test * n_pos / n]
    base = [math.floor(x) for x in exact]
    rest = test - sum(base)
    order = sorted(range(2), key=lambda i: -(exact[i] - base[i]))
    for i in order[:rest]:
        base[i] += 1
    return base[0], base[1]


def stratified_split(labelled: DataFrame, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Add ``split`` (train or test): a hold-out of ceil(share x n) rows keeping class shares.

    Which rows are held out depends only on the row key and the seed: those whose hash comes first in
    their class.  Rows are counted by the upper bits of the hash, so that only a few are sorted to find
    the last one held out, and no row is shuffled.
    """
    labelled = labelled.where(F.col(LABEL).isNotNull())
    place = F.shiftright(hash_key(KEYS, seed), 52)
    sizes: dict[bool, list] = {False: [], True: []}
    for label, at, n in sorted(map(tuple, labelled.groupBy(LABEL, place).count().collect())):
        sizes[label].append((at, n))
    held_out = F.lit(False)
    for label, left in zip(sizes, split_quotas(*(sum(n for _, n in sizes[c]) for c in sizes), test_share), strict=True):
        for at, n in sizes[label]:
            if 0 < left <= n:
                near = labelled.where((F.col(LABEL) == label) & (place == at)).select(hash_key(KEYS, seed).alias("h"))
                last = near.orderBy("h").offset(left - 1).first().h
                held_out |= (F.col(LABEL) == label) & (hash_key(KEYS, seed) <= last)
            left -= n
    return labelled.withColumn("split", F.when(held_out, "test").otherwise("train"))


def class_balance(train: DataFrame) -> DataFrame:
    """Negatives, positives and their ratio (null without positives)."""
    return train.agg(F.count_if(~F.col(LABEL)).cast("long").alias("negatives"),
                     F.count_if(F.col(LABEL)).cast("long").alias("positives")).select(
        "negatives", "positives",
        F.when(F.col("positives") > 0, F.col("negatives") / F.col("positives")).alias("ratio"))


def categorical_modes(train: DataFrame, cols=CATEGORICAL) -> DataFrame:
    """Most frequent non-null value per column; smallest value on ties.

    Values are counted per (column, value) with map-side combine, so a value
    holding a third of the rows costs one row per partition.
    """
    long = train.select(*cols).unpivot([], list(cols), "feature", "value").where(F.col("value").isNotNull())
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("feature").agg(
        F.min_by("value", F.struct((-F.col("n")).alias("neg"), F.col("value"))).alias("fill_value"))


def exact_medians(df: DataFrame, cols, accuracy: int = 20_000) -> dict[str, float | None]:
    """Exact median of each column's non-null values (mean of the middle two).

    A sketch first gives two values around each median.  Then only the values between them are counted one by
    one.  Should a middle value not lie there after all, the values are taken farther apart.
    """
    held = df.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in cols])
    out: dict[str, float | None] = dict.fromkeys(cols)
    margin, open_ = 2 / accuracy, list(cols)
    while open_:
        around = [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)]
        sketched = held.agg(*[F.struct(F.count(c).alias("n"), F.percentile_approx(c, around, accuracy).alias("ends")).alias(c) for c in open_]).first()
        sizes, ends = ({c: sketched[c][part] for c in open_ if sketched[c].n} for part in ("n", "ends"))
        if not sizes:
            break
        near = held.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.when(F.col(c) >= ends[c][0], F.col(c)).alias("v"), (F.col(c) <= ends[c][1]).alias("counts"))
            for c in sizes]))).where("counts")
        found: dict[str, list] = {c: [] for c in sizes}
        for feature, v, n in near.groupBy("feature", "v").agg(F.count(F.lit(1))).collect():
            found[feature].append((-math.inf if v is None else v, v is not None, n))
        for c in sizes:
            middle, seen, values = {(sizes[c] - 1) // 2, sizes[c] // 2}, 0, []
            for v, known, n in sorted(found[c]):
                values += [v for k in middle if known and seen <= k < seen + n]
                seen += n
            if len(values) == len(middle):
                out[c] = sum(values) / len(values)
        margin, open_ = margin * 100, [c for c in sizes if out[c] is None]
    return out


def known_fills(train: DataFrame) -> dict[str, str | None]:
    """Training mode of each categorical that has one, and exact training median of each numeric, as text."""
    modes = {r.feature: r.fill_value for r in categorical_modes(train).collect()}
    return modes | {c: None if v is None else repr(float(v)) for c, v in exact_medians(train, NUMERIC).items()}


def fill_values(train: DataFrame) -> DataFrame:
    """The values of :func:`known_fills` as a table."""
    rows = [(c, "numeric" if c in NUMERIC else "categorical", v) for c, v in known_fills(train).items()]
    return train.sparkSession.createDataFrame(rows, "feature string, kind string, fill_value string")

"""The closure risk of an event in each weekday and hour, to advise when to hold it.

Only a few of the model's features follow the weekday and hour.  So the trees are walked once per
event: a split on any other feature is decided once for all slots, and a leaf that all slots reach
adds one number.  The result is what scoring the event once for each slot gives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from roadsense.functions.calendar import SERVE_PEAK_HOURS, peak_flag, weekend_flag
from roadsense.operators.features import FEATURES

DAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
SLOTS = [(day, hour) for day in DAYS for hour in range(24)]


def with_flags(events: DataFrame) -> DataFrame:
    """The events with weekend and peak-hour flags that follow from their day and hour."""
    return events.withColumns({"is_weekend": weekend_flag("day_name"), "is_peak_hour": peak_flag("hour", SERVE_PEAK_HOURS)})


def _read_tree(node):
    """A fitted tree as nested (feature, threshold, left, right); a leaf is its value."""
    if node.getClass().getSimpleName() == "LeafNode":
        return float(node.prediction())
    split = node.split()
    return split.featureIndex(), split.threshold(), _read_tree(node.leftChild()), _read_tree(node.rightChild())


def _split_features(tree) -> set[int]:
    return set() if isinstance(tree, float) else {tree[0]} | _split_features(tree[2]) | _split_features(tree[3])


def _slot_features(prep: PipelineModel, names: list[str], events: DataFrame) -> dict[int, np.ndarray]:
    """The encoded features that follow day and hour, each with its value in every slot."""
    slots = with_flags(events.sparkSession.createDataFrame(SLOTS, "day_name string, hour int"))
    types = {f.name: f.dataType for f in events.schema}
    slots = slots.withColumns({c: F.lit(None).cast(types[c]) for c in FEATURES if c not in slots.columns})
    encoded = {(r.day_name, r.hour): r.features.toArray() for r in prep.transform(slots).select("day_name", "hour", "features").collect()}
    values = np.stack([encoded[slot] for slot in SLOTS])
    timed = ("cat__day_name_", "num__hour", "num__is_weekend", "num__is_peak_hour")
    return {i: values[:, i] for i, name in enumerate(names) if name.startswith(timed)}


def slot_margins(trees: list[tuple[float, object]], fixed: dict[int, np.ndarray], timed: dict[int, np.ndarray], rows: int) -> np.ndarray:
    """Weighted sum of all trees for each row and slot.

    ``fixed`` holds a value per row for each feature that no slot changes, ``timed`` one per slot for the others.
    """
    shared, varying = np.zeros(rows), np.zeros((rows, len(SLOTS)))

    def walk(tree, weight: float, some: np.ndarray, slots: np.ndarray) -> None:
        if not len(some) or not len(slots):
            return
        if isinstance(tree, float):
            if len(slots) == len(SLOTS):
                shared[some] += weight * tree
            else:
                varying[np.ix_(some, slots)] += weight * tree
            return
        feature, threshold, left, right = tree
        if feature in timed:
            goes_left = timed[feature][slots] <= threshold
            walk(left, weight, some, slots[goes_left])
            walk(right, weight, some, slots[~goes_left])
        else:
            goes_left = fixed[feature][some] <= threshold
            walk(left, weight, some[goes_left], slots)
            walk(right, weight, some[~goes_left], slots)

    for weight, tree in trees:
        walk(tree, weight, np.arange(rows), np.arange(len(SLOTS)))
    return shared[:, None] + varying


def slot_probabilities(pipeline: PipelineModel, names: list[str], events: DataFrame, out_col: str) -> DataFrame:
    """The events with an array of closure probabilities in the order of SLOTS.

    ``names`` are the encoded features' names, as saved with the model.
    """
    prep, booster = PipelineModel(stages=pipeline.stages[:-1]), pipeline.stages[-1]
    trees = [(weight, _read_tree(tree._call_java("rootNode"))) for weight, tree in zip(booster.treeWeights, booster.trees, strict=True)]
    timed = _slot_features(prep, names, events)
    fixed = sorted(set().union(*(_split_features(tree) for _, tree in trees)) - set(timed)) or [0]
    known = events.sparkSession.sparkContext.broadcast((trees, timed))

    def look(encoded: pa.Array) -> pa.Array:
        values = encoded.flatten().to_numpy(zero_copy_only=False).reshape(len(encoded), len(fixed))
        margins = slot_margins(known.value[0], dict(zip(fixed, values.T, strict=True)), known.value[1], len(encoded))
        chances = pa.array((1 / (1 + np.exp(-2 * margins))).ravel())
        return pa.ListArray.from_arrays(pa.array(np.arange(len(encoded) + 1) * len(SLOTS), pa.int32()), chances)

    sliced = VectorSlicer(inputCol="features", outputCol="_fixed", indices=fixed).transform(prep.transform(events))
    return sliced.withColumn(out_col, F.arrow_udf(look, "array<double>")(vector_to_array("_fixed"))).select(*events.columns, out_col)


def best_slot(scored: DataFrame, chances: str, requested: str) -> DataFrame:
    """Probability as requested, and the slot with the least: that requested if it is one of them, else the first of the week.

    ``chances`` names the array of :func:`slot_probabilities`, ``requested`` the event's own probability,
    which counts where its day and hour are no slot.
    """
    days = F.array(*map(F.lit, DAYS))
    day = F.array_position(days, F.col("day_name"))
    asked = F.when((day > 0) & F.col("hour").between(0, 23), ((day - 1) * 24 + F.col("hour")).cast("int"))
    own, least = F.get(chances, asked), F.array_min(chances)
    slot = F.when(own == least, asked).otherwise((F.array_position(chances, least) - 1).cast("int"))
    return scored.withColumn("_slot", slot).select(
        "request_id", F.coalesce(own, requested).alias("requested_probability"),
        F.get(days, F.floor(F.col("_slot") / 24).cast("int")).alias("best_day_name"),
        (F.col("_slot") % 24).cast("int").alias("best_hour"), least.alias("best_probability"))

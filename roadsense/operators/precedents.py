"""The nearest earlier incidents of the same cause for each planned event.

Reports are sorted by cause, by a curve that keeps near places together, and by incident, and cut into
cells of a few thousand rows; a busy cause or place just fills more cells.  An event first searches the
nearest cell of its cause.  The distances found there rule out most other cells, and it searches the rest.
Only the outlines of the cells are broadcast: at most MAX_CELLS, and one more for each partition.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadsense.functions.geo import WGS84_A_KM, WGS84_E2, ellipsoid_km_py
from roadsense.operators.graph import LABEL, usable_fix
from roadsense.operators.nearest import BOUNDS_AT_ONCE, least_km

CELL_ROWS = 4096
MAX_CELLS = 200_000
#: Events that one task compares with a cell; a cell that more events ask for is copied to several tasks.
VISITS = 20_000
PAIRS_AT_ONCE = 1_000_000
#: Two computations of one distance differ by less than this share of it.
ROUNDING = 1e-12
FOUND = f"request_id long, distance_km double, incident_id long, {LABEL} boolean"


def place_on_curve() -> Column:
    """The bits of latitude and longitude in turn, so that near places mostly get near numbers."""
    def every_other_bit(share: Column) -> Column:
        bits = F.floor(share * (2**31 - 1)).cast("long")
        for gap, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                          (2, 0x3333333333333333), (1, 0x5555555555555555)):
            bits = bits.bitwiseOR(F.shiftleft(bits, gap)).bitwiseAND(F.lit(mask))
        return bits

    north, east = every_other_bit((F.col("latitude") + 90) / 180), every_other_bit((F.col("longitude") + 180) / 360)
    return F.shiftleft(north, 1).bitwiseOR(east)


def known_reports(log: DataFrame) -> DataFrame:
    """Reports that can be precedents, each with the time it is ``known`` and ``until`` when it is its incident's latest."""
    rows = log.select("incident_id", "reported_at", "event_cause", "latitude", "longitude", LABEL).distinct()
    following = F.lead("reported_at").over(Window.partitionBy("incident_id").orderBy("reported_at"))
    rows = rows.withColumns({"known": F.unix_micros("reported_at"), "until": F.coalesce(F.unix_micros(following), F.lit(2**63 - 1))})
    return rows.where(usable_fix() & F.col("event_cause").isNotNull() & F.col(LABEL).isNotNull()).drop("reported_at")


def cut_into_cells(reports: DataFrame, cell_rows: int = CELL_ROWS) -> DataFrame:
    """The reports with the ``cell`` that each lies in."""
    order = ["event_cause", "curve", "incident_id"]
    rows = reports.withColumn("curve", place_on_curve()).repartitionByRange(*order).sortWithinPartitions(*order)
    # These ids number the rows of a partition, whose own number is in the upper bits.
    rows = rows.withColumn("cell", F.monotonically_increasing_id()).drop("curve").checkpoint()
    bits = math.ceil(math.log2(max(cell_rows, rows.count() / MAX_CELLS)))
    return rows.withColumn("cell", F.shiftright("cell", bits))


@dataclass
class Outlines:
    """Which causes, places, times and incidents each cell holds, in the order of the causes."""

    cells: np.ndarray
    first_cause: np.ndarray
    last_cause: np.ndarray
    low: np.ndarray
    high: np.ndarray
    known: np.ndarray
    incident: np.ndarray

    @classmethod
    def of(cls, reports: DataFrame) -> Outlines:
        t = reports.groupBy("cell").agg(
            F.min("event_cause").alias("first"), F.max("event_cause").alias("last"), F.min("latitude").alias("south"),
            F.min("longitude").alias("west"), F.max("latitude").alias("north"), F.max("longitude").alias("east"),
            F.min("known").alias("known"), F.min("incident_id").alias("incident")).toArrow().sort_by("cell")
        first, last = (np.array(t[c].to_pylist(), object) for c in ("first", "last"))
        low, high = (np.stack([t[c].to_numpy() for c in corner], 1) for corner in (("south", "west"), ("north", "east")))
        return cls(t["cell"].to_numpy(), first, last, low, high, t["known"].to_numpy(), t["incident"].to_numpy())

    def within(self, cause: str, places: np.ndarray, at: np.ndarray, km: np.ndarray, incident: np.ndarray,
               nearest: bool) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of event and cell, where the cell may hold something better than the incident at ``km``.

        With ``nearest``, only the nearest such cell of each event, and the smallest of those around it: one bad
        fix stretches a cell over the whole city, though it holds few of the reports there.
        """
        own = slice(np.searchsorted(self.last_cause, cause), np.searchsorted(self.first_cause, cause, "right"))
        low, high = self.low[own], self.high[own]
        events, cells = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if not len(low):
            return events[0], cells[0]
        point = (low == high).all(1)
        step = max(1, BOUNDS_AT_ONCE // len(low))
        for i in range(0, len(places), step):
            some = slice(i, i + step)
            least = least_km(low, high, places[some])
            least[:, point] = ellipsoid_km_py(places[some, :1], places[some, 1:], low[point, 0], low[point, 1])
            limit = km[some, None]
            late = point & (least >= limit * (1 - ROUNDING)) & (self.incident[own] > incident[some, None])
            maybe = (least * (1 - ROUNDING) <= limit) & (self.known[own] < at[some, None]) & ~late
            if nearest:
                event = np.flatnonzero(maybe.any(1))
                least = np.where(maybe, least, np.inf)[event]
                cell = np.where(least == least.min(1, keepdims=True), (high - low).sum(1), np.inf).argmin(1)
            else:
                event, cell = np.nonzero(maybe)
            events.append(event + i)
            cells.append(self.cells[own][cell])
        return np.concatenate(events), np.concatenate(cells)


def least_km_to_points(lat: np.ndarray, lon: np.ndarray, to_lat: np.ndarray, to_lon: np.ndarray) -> np.ndarray:
    """No point is nearer to a place than this; one row per place.  Much quicker than the distance itself."""
    if not len(to_lat):
        return np.zeros((len(lat), 0))
    outer = np.maximum(abs(lat + to_lat.min()), abs(lat + to_lat.max())) / 2
    north = (lat - to_lat) * np.radians(WGS84_A_KM * (1 - WGS84_E2))
    east = (lon - to_lon) * np.radians(WGS84_A_KM * np.maximum(np.cos(np.radians(outer)), 0))
    north *= north
    east *= east
    north += east
    return np.sqrt(north, out=north) * (1 - 1e-9)


def search_cell(events: pa.Table, reports: pa.Table, k: int) -> pa.Table:
    """The ``k`` best precedents of each event within one cell."""
    reports = reports.sort_by("incident_id")
    places, known, until, incident = (reports[c].to_numpy() for c in ("latitude", "known", "until", "incident_id"))
    east, causes = reports["longitude"].to_numpy(), reports["event_cause"].combine_chunks()
    code = pc.index_in(causes, causes.unique()).to_numpy(zero_copy_only=False)
    asked = pc.fill_null(pc.index_in(events["event_cause"], causes.unique()), -1).to_numpy()
    lat, lon, at = (events[c].to_numpy()[:, None] for c in ("latitude", "longitude", "at"))
    found = [np.zeros((3, 0))]
    step = max(1, PAIRS_AT_ONCE // max(len(incident), 1))
    for i in range(0, events.num_rows, step):
        some = slice(i, i + step)
        least = least_km_to_points(lat[some], lon[some], places, east)
        least[(asked[some, None] != code) | (known >= at[some]) | (until < at[some])] = np.inf
        last = np.full((len(least), 1), np.finfo(float).max)
        if len(incident) > k:  # the true distances of the likeliest k leave few others to measure
            likely = np.argpartition(least, k - 1, axis=1)[:, :k]
            km = ellipsoid_km_py(lat[some], lon[some], places[likely], east[likely])
            full = np.isfinite(np.take_along_axis(least, likely, 1)).all(1)
            last[full, 0] = km[full].max(1) * (1 + ROUNDING)
        event, report = np.nonzero(least <= last)
        km = ellipsoid_km_py(lat[some][event, 0], lon[some][event, 0], places[report], east[report])
        order = np.lexsort((report, km, event))
        event, report, km = event[order], report[order], km[order]
        best = np.arange(len(event)) - np.searchsorted(event, event) < k
        found.append(np.stack([event[best] + i, report[best], km[best]]))
    event, report, km = np.concatenate(found, axis=1)
    report = pa.array(report.astype(np.int64))
    return pa.table({"request_id": events["request_id"].take(pa.array(event.astype(np.int64))), "distance_km": km,
                     "incident_id": reports["incident_id"].take(report), LABEL: reports[LABEL].take(report)})


def nearest_precedents(events: DataFrame, log: DataFrame, k: int = 5, cell_rows: int = CELL_ROWS) -> DataFrame:
    """The ``k`` nearest incidents of each event's cause, as known just before it was requested, nearest first.

    An incident stands with its latest report before that time, and needs a label and a usable fix in it.
    Equal distances rank by incident_id.  Events are told apart by request_id; those without a cause or a
    usable fix have no rows.
    """
    reports = cut_into_cells(known_reports(log), cell_rows)
    outlines = events.sparkSession.sparkContext.broadcast(Outlines.of(reports))
    events = events.where(usable_fix() & F.col("event_cause").isNotNull() & F.col("requested_at").isNotNull()).select(
        "request_id", "event_cause", "latitude", "longitude", F.unix_micros("requested_at").alias("at")).distinct()
    ranked = Window.partitionBy("request_id").orderBy("distance_km", "incident_id")

    def cells(nearest: bool, *limits: Column) -> Column:
        def run(causes: pa.Array, lat: pa.Array, lon: pa.Array, at: pa.Array, km: pa.Array, incident: pa.Array) -> pa.Array:
            places = np.stack([lat.to_numpy(), lon.to_numpy()], 1)
            rows = [a.to_numpy() for a in (at, km, incident)]
            causes, found = causes.dictionary_encode(), [np.zeros((2, 0), np.int64)]
            for i, cause in enumerate(causes.dictionary.to_pylist()):
                own = np.flatnonzero(causes.indices.to_numpy() == i)
                event, cell = outlines.value.within(cause, places[own], *(r[own] for r in rows), nearest)
                found.append(np.stack([own[event], cell]))
            event, cell = np.concatenate(found, axis=1)
            order = np.argsort(event, kind="stable")
            return pa.ListArray.from_arrays(pa.array(np.searchsorted(event[order], np.arange(len(places) + 1)), pa.int32()),
                                            pa.array(cell[order]))

        return F.arrow_udf(run, "array<long>")("event_cause", "latitude", "longitude", "at", *limits)

    def search(visits: DataFrame) -> DataFrame:
        shares = visits.groupBy("cell").agg(F.ceil(F.count("*") / VISITS).alias("shares"))
        asked = visits.join(shares, "cell").withColumn("share", F.pmod(F.xxhash64("request_id"), "shares")).drop("shares")
        copies = shares.select("cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share"))
        held = reports.join(copies, "cell")
        return asked.groupBy("cell", "share").cogroup(held.groupBy("cell", "share")).applyInArrow(
            lambda e, r: search_cell(e, r, k), FOUND)

    anything = F.lit(math.inf), F.lit(2**63 - 1)
    first = events.withColumn("cell", F.explode(cells(True, *anything))).checkpoint()
    near = search(first).checkpoint()
    worst = near.groupBy("request_id").agg(F.count("*").alias("n"), F.max(F.struct("distance_km", "incident_id")).alias("worst"))
    full = F.coalesce(F.col("n") == k, F.lit(False))
    limits = [F.when(full, F.col("worst")[c]).otherwise(other) for c, other in zip(("distance_km", "incident_id"), anything, strict=True)]
    others = first.withColumnRenamed("cell", "searched").join(worst, "request_id", "left").withColumn(
        "cell", F.explode(cells(False, *limits))).where("cell <> searched").select(*first.columns).checkpoint()
    return (near.unionByName(search(others)).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("request_id", "rank", "incident_id", "distance_km", LABEL))

"""Reversible removal of lines that many documents share.

A LineIndex keeps an exact table of which document holds which line key, as an
append-only log of changes: adding documents appends +1 rows, removing them -1
rows, so any batch can be taken back.  Keys lie in shards.  Each shard has a cuckoo
filter of the keys that enough documents hold now; documents are cleaned by asking
the filters first and looking up only possible repeats in the exact table.

A line's key is the line without white space at both ends, A-Z lower-cased.  A key of
at least ``min_chars`` code points in at least ``min_docs`` documents loses all its
lines, except in the document with the largest id that holds it.

Odd input: a null or empty text is one empty line; repeated ids count as one
document; rows without an id are not counted and keep all their lines; a
document added twice must be removed twice.  All columns are kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsense.llm.columns import free_name
from roadsense.llm.word_arrays import WHITE_SPACE, find_lines, find_words, hash_spans, mix, text_blocks
from roadsense.session import fresh_dir

MIN_CHARS, MIN_DOCS = 20, 3
SHARDS = 64
#: Filters up to this many bytes are broadcast; lines of the other shards all go to the exact table.
FILTER_BYTES = 64 << 20
KEY = ["shard", "high", "low"]


class CuckooFilter:
    """A set of 64-bit keys as 16-bit fingerprints in buckets of four, with removal."""

    def __init__(self, slots: np.ndarray):
        self.slots = slots

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        return cls(np.zeros((1 << max(math.ceil(math.log2(max(keys, 4) / 2.5)), 1), 4), np.uint16))

    def _other(self, at: np.ndarray, prints: np.ndarray) -> np.ndarray:
        return at ^ (mix(prints.astype(np.uint64)) & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        prints = np.maximum(keys >> np.uint64(48), np.uint64(1)).astype(np.uint16)
        at = (keys & np.uint64(len(self.slots) - 1)).astype(np.int64)
        return prints, at, self._other(at, prints)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, at, other = self._places(keys)
        return ((self.slots[at] == prints[:, None]) | (self.slots[other] == prints[:, None])).any(1)

    def add(self, keys: np.ndarray) -> bool:
        """False if the filter is too full; it must then be built anew, with more room."""
        prints, at, _ = self._places(keys)
        rng = np.random.default_rng(0)
        for _ in range(1000):
            if not len(prints):
                return True
            rows, one = np.unique(at, return_index=True)
            free = self.slots[rows] == 0
            slot = np.where(free.any(1), free.argmax(1), rng.integers(0, 4, len(rows)))
            out = self.slots[rows, slot]
            self.slots[rows, slot] = prints[one]
            wait = np.ones(len(prints), bool)
            wait[one] = False
            moved = out > 0
            prints, at = (np.concatenate([prints[wait], out[moved]]),
                          np.concatenate([at[wait], self._other(rows[moved], out[moved])]))
        return False

    def remove(self, keys: np.ndarray) -> None:
        """Take out keys that were added."""
        for p, a, b in zip(*self._places(keys), strict=True):
            row = a if (self.slots[a] == p).any() else b
            self.slots[row, (self.slots[row] == p).argmax()] = 0


def line_keys(texts: pa.Array, min_chars: int) -> Iterator[tuple]:
    """For blocks of texts: first row, bytes, lines (starts, ends, rows' bounds) and keys.

    A key is two 64-bit hashes; lines that are too short have 0.
    """
    for first, data, offsets in text_blocks(texts):
        starts, ends, bounds = find_lines(data, offsets)
        begin, end, _ = find_words(data, offsets, WHITE_SPACE)
        a, b = np.searchsorted(begin, starts), np.searchsorted(end, ends, "right")
        some = np.flatnonzero(b > a)
        begin, end = begin[a[some]], end[b[some] - 1]
        chars = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
        long = chars[end] - chars[begin] >= min_chars
        some, begin, end = some[long], begin[long], end[long]
        keys = np.zeros((len(starts), 2), np.uint64)
        keys[some, 0] = hash_spans(data, begin, end, lower=True) | np.uint64(1)
        keys[some, 1] = hash_spans(data, begin, end, lower=True, table=1)
        yield first, data, starts, ends, bounds, keys


def distinct_keys(texts: pa.Array, min_chars: int, shards: int, filters: dict[int, CuckooFilter]) -> pa.Array:
    """The distinct keys of each text; where a shard has a filter, only those that it may hold."""
    rows, found = [], []
    for first, _, _, _, bounds, keys in line_keys(texts, min_chars):
        line = np.flatnonzero(keys[:, 0])
        shard = keys[line, 0] >> np.uint64(1) & np.uint64(0xFFFF)
        shard = (shard % np.uint64(shards)).astype(np.int64)
        maybe = np.ones(len(line), bool)
        for s, known in filters.items():
            own = np.flatnonzero(shard == s)
            maybe[own] = known.contains(keys[line[own], 1])
        line, shard = line[maybe], shard[maybe]
        row = np.searchsorted(bounds, line, "right") - 1
        unique = np.unique(np.stack([(row + first).astype(np.uint64), shard.astype(np.uint64), *keys[line].T]), axis=1)
        rows.append(unique[0].astype(np.int64))
        found.append(unique[1:])
    shard, high, low = np.concatenate([np.zeros((3, 0), np.uint64), *found], axis=1)
    keys = pa.StructArray.from_arrays([pa.array(shard.astype(np.int32)), pa.array(high.view(np.int64)),
                                       pa.array(low.view(np.int64))], names=KEY)
    row = np.concatenate([np.zeros(0, np.int64), *rows])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32()), keys)


def drop_lines(texts: pa.Array, keys: pa.ListArray, min_chars: int) -> pa.Array:
    """Each text without the lines of its given keys, its number of lines, and how many were dropped."""
    ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(keys), 0).to_numpy(zero_copy_only=False))])
    flat = keys.flatten()
    gone = np.stack([flat.field(i).to_numpy(zero_copy_only=False).view(np.uint64) for i in range(2)], 1).copy()
    kept, n_lines, n_dropped = texts.to_pylist(), np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    for first, data, starts, stops, bounds, own in line_keys(texts, min_chars):
        n_lines[first:first + len(bounds) - 1] = np.diff(bounds)
        for row in np.flatnonzero(np.diff(ends[first:first + len(bounds)])).tolist():
            lines = slice(bounds[row], bounds[row + 1])
            drop = {tuple(k) for k in gone[ends[first + row]:ends[first + row + 1]].tolist()}
            stay = np.array([tuple(k) not in drop for k in own[lines].tolist()])
            kept[first + row] = b"\n".join(
                data[a:b].tobytes() for a, b in zip(starts[lines][stay], stops[lines][stay], strict=True)).decode()
            n_dropped[first + row] = (~stay).sum()
    return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(n_lines), pa.array(n_dropped)],
                                      names=["text", "n_lines", "n_dropped"])


class LineIndex:
    """Which documents hold which lines, kept in a folder that all executors reach."""

    def __init__(self, spark: SparkSession, folder: str | None = None, min_chars: int = MIN_CHARS,
                 min_docs: int = MIN_DOCS, shards: int = SHARDS):
        """Open the index of a folder, or begin a new one (in the shared folder unless another is given)."""
        self.spark, self.folder = spark, folder or fresh_dir(spark, "line-index")
        self.min_chars, self.min_docs, self.shards = min_chars, min_docs, shards
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/filters")
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.batches = len(files.listStatus(path)) if files.exists(path) else 0

    def _changes(self) -> DataFrame:
        return self.spark.read.parquet(*(f"{self.folder}/changes/{i}" for i in range(self.batches)))

    def repeated(self) -> DataFrame:
        """The keys that enough documents hold, with the largest id that does."""
        return (self._changes().groupBy(*KEY, "id").agg(F.sum("change").alias("held")).where("held > 0")
                .groupBy(*KEY).agg(F.count("*").alias("n_docs"), F.max("id").alias("last"))
                .where(F.col("n_docs") >= self.min_docs))

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Count the documents' lines."""
        self._change(docs, id_col, text_col, 1)

    def remove(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Take back documents that were added, with the texts they had."""
        self._change(docs, id_col, text_col, -1)

    def _change(self, docs: DataFrame, id_col: str, text_col: str, change: int) -> None:
        now, before = self.batches, self.repeated().select(*KEY) if self.batches else None
        (docs.where(F.col(id_col).isNotNull())
         .select(F.col(id_col).cast("long").alias("id"), F.explode(self._keys(text_col, {})).alias("key"))
         .select("key.*", "id", F.lit(change).alias("change"))
         .write.mode("overwrite").parquet(f"{self.folder}/changes/{now}"))
        self.batches += 1
        after = self.repeated()
        if before is None:
            moved = after.select(*KEY, F.lit(True).alias("enters"))
            filters = self.spark.createDataFrame([], "shard int, slots binary")
        else:
            moved = (after.select(*KEY).exceptAll(before).withColumn("enters", F.lit(True)).unionByName(
                before.exceptAll(after.select(*KEY)).withColumn("enters", F.lit(False))))
            filters = self.spark.read.parquet(f"{self.folder}/filters/{now - 1}")

        def update(key: tuple, moved: pa.Table, old: pa.Table) -> pa.Table:
            keys, enters = moved["low"].to_numpy().view(np.uint64), moved["enters"].to_numpy()
            slots = old["slots"][0].as_py() if len(old) else None
            current = (CuckooFilter(np.frombuffer(slots, np.uint16).reshape(-1, 4).copy()) if slots
                       else CuckooFilter.sized(2 * len(keys)))
            current.remove(keys[~enters])
            # A filter that was or gets too full stays empty: all keys of its shard go to the exact table.
            full = slots == b"" or not current.add(keys[enters])
            return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()),
                             "slots": pa.array([b"" if full else current.slots.tobytes()], pa.binary())})

        moved.groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(
            update, "shard int, slots binary").write.mode("overwrite").parquet(f"{self.folder}/filters/{now}")

    def _keys(self, text_col: str, filters: dict[int, CuckooFilter]):
        min_chars, shards = self.min_chars, self.shards
        known = self.spark.sparkContext.broadcast(filters)
        return F.arrow_udf(lambda t: distinct_keys(t, min_chars, shards, known.value),
                           "array<struct<shard int, high long, low long>>")(text_col)

    def _filters(self) -> dict[int, CuckooFilter]:
        """Filters of as many shards as fit the bound; a shard without a repeated key has an empty one."""
        table = self.spark.read.parquet(f"{self.folder}/filters/{self.batches - 1}")
        sizes = table.select("shard", F.length("slots")).collect()
        chosen, total = [], 0
        for shard, size in sorted(sizes, key=lambda r: r[1]):
            total += size
            if size and total <= FILTER_BYTES:
                chosen.append(shard)
        found = {s: CuckooFilter.sized(0) for s in {*range(self.shards)} - {r[0] for r in sizes}}
        return found | {r[0]: CuckooFilter(np.frombuffer(r[1], np.uint16).reshape(-1, 4))
                        for r in table.where(F.col("shard").isin(chosen)).collect()}

    def clean(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", out_col: str = "lines") -> DataFrame:
        """The documents with a struct column: text without repeated lines, n_lines, n_dropped."""
        id_, min_chars = docs[id_col].cast("long"), self.min_chars
        doc, keys = free_name(docs, "line_doc"), free_name(docs, "line_keys")
        possible = docs.where(id_.isNotNull()).select(
            id_.alias("id"), F.explode(self._keys(text_col, self._filters())).alias("key")).select("id", "key.*")
        drops = (possible.join(self.repeated().select(*KEY, "last"), KEY).where("id <> last")
                 .groupBy("id").agg(F.collect_set(F.struct("high", "low")).alias("keys"))
                 .select(F.col("id").alias(doc), F.col("keys").alias(keys)))
        cut = F.arrow_udf(lambda t, k: drop_lines(t, k, min_chars), "text string, n_lines long, n_dropped long")
        return (docs.join(drops.hint("shuffle_hash"), id_ == F.col(doc), "left")
                .withColumn(out_col, cut(docs[text_col], keys)).drop(doc, keys))


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS,
                min_docs: int = MIN_DOCS) -> DataFrame:
    """The documents, columns as they were, without the lines that they repeat from one another."""
    index = LineIndex(docs.sparkSession, min_chars=min_chars, min_docs=min_docs)
    index.add(docs, id_col, text_col)
    lines = free_name(docs, "lines")
    cleaned = index.clean(docs, id_col, text_col, lines)
    return cleaned.withColumn(text_col, F.col(lines)["text"]).drop(lines)

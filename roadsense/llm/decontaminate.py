"""Benchmark decontamination with suffix arrays over the training texts.

Each Arrow batch of documents is one shard.  The words that also occur in the
benchmark become integers, and the positions where a benchmark window could
begin are sorted by the words that follow them: the shard's suffix array.
Every suffix of every benchmark item is then looked up by binary search, which
gives all places where its window occurs.  Occurrences that continue each other
are joined to the longest verbatim match of each item in each document.

A window is WINDOW consecutive words of an item; an item of fewer words is one
window.  Words are runs of letters, digits and non-ASCII characters, A-Z
lower-cased.

Odd input: null and empty texts have no words and match nothing; repeated rows
are judged one by one; an item without words matches nothing; an item without an
id is reported under the empty id; an empty benchmark leaves every document.
A large benchmark is searched in several passes, so that a task holds one part of it at a time.
All columns of the documents are kept, and the result column may be renamed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadsense.llm.columns import free_name
from roadsense.llm.word_arrays import PUNCTUATION, find_words, hash_spans, text_blocks

WINDOW = 10
#: Words of the benchmark that are broadcast at once, at about 50 bytes each; more take several passes.
MAX_BENCHMARK_WORDS = 4_000_000
MATCH_TYPE = ("n_words long, n_hit long, "
              "matches array<struct<item_id string, item_word int, doc_word int, n_words int>>, "
              "hits array<struct<start int, end int>>")


@dataclass
class Suffixes:
    """Distinct windows of the benchmark and the places where each stands."""

    vocabulary: np.ndarray  # sorted word hashes; a word's number is its place + 1
    low: np.ndarray  # smallest and largest key that begin with the window
    high: np.ndarray
    lengths: np.ndarray
    places: np.ndarray  # places[first[w]:first[w + 1]]: (item, word) of window w
    first: np.ndarray
    item_ids: list[str]


def _keys(numbers: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort as the rows do."""
    return np.ascontiguousarray(numbers, ">u4").view(f"S{4 * numbers.shape[1]}").ravel()


def benchmark_parts(benchmark: DataFrame, max_words: int = MAX_BENCHMARK_WORDS, id_col: str = "item_id",
                    text_col: str = "text") -> list[DataFrame]:
    """The benchmark, cut by item into parts of about half of ``max_words`` if it has more, at eight characters a word."""
    size = benchmark.select(F.sum(F.length(text_col))).first()[0] or 0
    if size <= 8 * max_words:
        return [benchmark]
    parts = -(-size // (4 * max_words))
    return [benchmark.where(F.pmod(F.xxhash64(id_col), F.lit(parts)) == i) for i in range(parts)]


def benchmark_suffixes(benchmark: DataFrame, window: int = WINDOW, id_col: str = "item_id", text_col: str = "text") -> Suffixes:
    """Number the benchmark's words and collect the windows at all its suffixes."""
    rows = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")), text_col).collect()
    hashes, spans = [], []
    for first, data, offsets in text_blocks(pa.array([r[1] for r in rows], pa.large_string())):
        starts, ends, bounds = find_words(data, offsets, PUNCTUATION)
        hashed = hash_spans(data, starts, ends, lower=True)
        for i in range(len(bounds) - 1):
            hashes.append(hashed[bounds[i]:bounds[i + 1]])
            spans.append(first + i)
    vocabulary = np.unique(np.concatenate([*hashes, np.zeros(0, np.uint64)]))
    keys, lengths, places = [np.zeros((0, window), np.uint32)], [], []
    for item, words in zip(spans, hashes, strict=True):
        if not len(words):
            continue
        numbers = np.zeros(max(len(words), window), np.uint32)
        numbers[:len(words)] = np.searchsorted(vocabulary, words) + 1
        own = np.lib.stride_tricks.sliding_window_view(numbers, window)
        keys.append(own)
        lengths += [min(len(words), window)] * len(own)
        places += [(item, word) for word in range(len(own))]
    numbers = np.concatenate(keys)
    low, first_at, which = np.unique(_keys(numbers), return_index=True, return_inverse=True)
    lengths = np.array(lengths, np.int64)[first_at]
    high = numbers[first_at]
    high[np.arange(window) >= lengths[:, None]] = 0xFFFFFFFF
    order = np.argsort(which, kind="stable")
    return Suffixes(vocabulary, low, _keys(high), lengths, np.array(places, np.int64).reshape(-1, 2)[order],
                    np.searchsorted(which[order], np.arange(len(low) + 1)), [r[0] for r in rows])


def _suffix_starts(texts: pa.Array, suffixes: Suffixes, window: int):
    """Words per row; row, word and key of each position where a window could begin."""
    counts, found = np.zeros(len(texts), np.int64), []
    shortest = suffixes.lengths.min(initial=window)
    common = np.zeros(1 << 20, bool)
    common[suffixes.vocabulary >> np.uint64(44)] = True
    for first, data, offsets in text_blocks(texts):
        starts, ends, bounds = find_words(data, offsets, PUNCTUATION)
        counts[first:first + len(bounds) - 1] = np.diff(bounds)
        hashed = hash_spans(data, starts, ends, lower=True)
        known = np.flatnonzero(common[hashed >> np.uint64(44)])
        place = np.minimum(np.searchsorted(suffixes.vocabulary, hashed[known]), len(suffixes.vocabulary) - 1)
        right = suffixes.vocabulary[place] == hashed[known] if len(known) else np.zeros(0, bool)
        known = known[right]
        numbers = np.zeros(len(starts) + window, np.uint32)
        numbers[known] = place[right] + 1
        stops = np.union1d(np.flatnonzero(numbers[:len(starts)] == 0), bounds)
        run = stops[np.searchsorted(stops, known, "right")] - known if len(known) else known
        at, run = known[run >= shortest], run[run >= shortest]
        if len(at):
            keys = numbers[at[:, None] + np.arange(window)]
            keys[np.arange(window) >= run[:, None]] = 0
            row = np.searchsorted(bounds, at, "right") - 1
            found.append((row + first, at - bounds[row], keys))
    if not found:
        return counts, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, f"S{4 * window}")
    rows, words, keys = map(np.concatenate, zip(*found, strict=True))
    return counts, rows, words, _keys(keys)


def _spread(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All integers of the ranges, and the range that each comes from."""
    sizes = last - first
    which = np.repeat(np.arange(len(first)), sizes)
    return np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes - first, sizes), which


def search_shard(texts: pa.Array, suffixes: Suffixes, window: int = WINDOW) -> pa.Array:
    """Words, words inside benchmark windows, and longest match per item, for each text."""
    counts, rows, words, keys = _suffix_starts(texts, suffixes, window)
    order = np.argsort(keys, kind="stable")  # the suffix array
    keys, rows, words = keys[order], rows[order], words[order]
    at, which = _spread(np.searchsorted(keys, suffixes.low, "left"), np.searchsorted(keys, suffixes.high, "right"))

    base = np.cumsum(counts) - counts
    start = base[rows[at]] + words[at]
    order = np.argsort(start, kind="stable")
    start, end = start[order], (start + suffixes.lengths[which])[order]
    reached = np.maximum.accumulate(np.concatenate([[0], end]))[:-1]
    in_row = rows[at][order]
    n_hit = np.bincount(in_row, np.maximum(end - np.maximum(start, reached), 0), len(texts)).astype(np.int64)
    opens = np.flatnonzero((start > reached) | (np.diff(in_row, prepend=-1) != 0))
    closes = np.concatenate([opens[1:], [len(end)]])[:len(opens)] - 1
    hit_row = in_row[opens]
    hits = pa.StructArray.from_arrays([
        pa.array(start[opens] - base[hit_row], pa.int32()),
        pa.array(np.maximum.accumulate(end)[closes] - base[hit_row], pa.int32())], names=["start", "end"])
    hits = pa.ListArray.from_arrays(pa.array(np.searchsorted(hit_row, np.arange(len(texts) + 1)), pa.int32()), hits)

    place, hit = _spread(suffixes.first[which], suffixes.first[which + 1])
    row, word, length = rows[at][hit], words[at][hit], suffixes.lengths[which][hit]
    item, item_word = suffixes.places[place].T
    order = np.lexsort((word, word - item_word, item, row))
    row, word, length, item, item_word = (x[order] for x in (row, word, length, item, item_word))
    go_on = (np.diff(row) == 0) & (np.diff(item) == 0) & (np.diff(word) == 1) & (np.diff(item_word) == 1)
    heads = np.flatnonzero(np.concatenate([np.ones(min(len(row), 1), bool), ~go_on]))
    length = length[heads] + np.diff(np.concatenate([heads, [len(row)]])) - 1
    row, word, item, item_word = row[heads], word[heads], item[heads], item_word[heads]
    order = np.lexsort((word, -length, item, row))
    best = order[np.concatenate([np.ones(min(len(row), 1), bool),
                                 (np.diff(row[order]) != 0) | (np.diff(item[order]) != 0)])]
    ids = pa.array([suffixes.item_ids[i] for i in item[best]], pa.string())
    found = pa.StructArray.from_arrays(
        [ids, *(pa.array(x[best], pa.int32()) for x in (item_word, word, length))],
        names=["item_id", "item_word", "doc_word", "n_words"])
    offsets = pa.array(np.searchsorted(row[best], np.arange(len(texts) + 1)), pa.int32())
    return pa.StructArray.from_arrays(
        [pa.array(counts), pa.array(n_hit), pa.ListArray.from_arrays(offsets, found), hits],
        names=["n_words", "n_hit", "matches", "hits"])


def benchmark_matches(text: Column | str, suffixes: Broadcast, window: int = WINDOW) -> Column:
    """Struct column: n_words, n_hit, the longest match of each benchmark item found, and the words hit."""
    def search(texts: pa.Array) -> pa.Array:
        return search_shard(texts, suffixes.value, window)

    return F.arrow_udf(search, MATCH_TYPE)(text)


def _join_matches(one: Column, other: Column) -> Column:
    """The matches of two parts of a benchmark in the same text; words that both hit count once."""
    hits = F.array_sort(F.concat(one["hits"], other["hits"]))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n_hit"))

    def step(now: Column, hit: Column) -> Column:
        new = hit["end"] - F.greatest(now["end"], hit["start"])
        return F.struct(F.greatest(now["end"], hit["end"]).alias("end"), (now["n_hit"] + F.greatest(new, F.lit(0))).alias("n_hit"))

    return F.struct(one["n_words"].alias("n_words"), F.aggregate(hits, start, step, lambda now: now["n_hit"]).alias("n_hit"),
                    F.concat(one["matches"], other["matches"]).alias("matches"), hits.alias("hits"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", window: int = WINDOW,
                       out_col: str = "contamination", max_words: int = MAX_BENCHMARK_WORDS) -> DataFrame:
    """The documents with a column that holds their benchmark matches."""
    first, *others = benchmark_parts(benchmark, max_words)
    broadcast = docs.sparkSession.sparkContext.broadcast
    docs = docs.withColumn(out_col, benchmark_matches(docs[text_col], broadcast(benchmark_suffixes(first, window)), window))
    more = free_name(docs, "more_matches")
    for part in others:
        docs = docs.checkpoint()
        docs = docs.withColumn(more, benchmark_matches(docs[text_col], broadcast(benchmark_suffixes(part, window)), window))
        docs = docs.withColumn(out_col, _join_matches(docs[out_col], docs[more])).drop(more)
    return docs


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", window: int = WINDOW,
                        max_words: int = MAX_BENCHMARK_WORDS) -> DataFrame:
    """The documents in which no window of the benchmark occurs, columns as they were."""
    for i, part in enumerate(benchmark_parts(benchmark, max_words)):
        docs = docs.checkpoint() if i else docs
        suffixes = docs.sparkSession.sparkContext.broadcast(benchmark_suffixes(part, window))
        docs = docs.where(benchmark_matches(docs[text_col], suffixes, window)["n_hit"] == 0)
    return docs

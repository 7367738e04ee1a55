"""Near-duplicate groups by a chosen-path set similarity join.

A document's set holds its distinct word shingles.  Documents with equal sets form
one class, and only class representatives go on.  Each of several independent trees
deals them to nodes by a minwise token.  A node that is too large branches: its
members are dealt again by further minwise tokens chosen for that node.  Small
nodes are compared exhaustively, by sketches of minwise bytes that a pair
of the asked similarity passes but for one in about a billion.  What may be linked is
then brought together once with the full sets, and links are confirmed on these.

The trees are repeated until a pair at the threshold is missed by all of them with a
chance of at most 1 - recall.  Groups are never expanded into all pairs: a comparison
follows links from document to document and drops what it has reached.

Odd input: a text that is null, empty or without words has an empty set and stands
alone; a text with fewer words than a shingle is one shingle; a row without an id
stands alone; rows that share an id count as one document.  All columns are kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadsense.llm.word_arrays import WHITE_SPACE, find_words, hash_spans, hash_windows, mix, text_blocks
from roadsense.operators.components import connected
from roadsense.operators.iterate import RoundStore

SHINGLE = 5
THRESHOLD = 80  # percent
RECALL = 0.999999
TOKENS = 64  # minwise tokens of a document; a sketch holds one byte of each
#: Members of a node, and shingles of a group, that one task compares.
NODE_DOCS = 2_000
GROUP_SHINGLES = 4_000_000
#: A node's members are dealt again by so many tokens, so many times.
CHOICES, LEVELS = 3, 6
_FACTORS = np.random.default_rng(2).integers(1, 1 << 63, TOKENS, dtype=np.uint64) | np.uint64(1)
SUMMARY_TYPE = "n_shingles long, low long, high long, roots array<long>, sketch binary"


def shingle_sets(texts: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    for _, data, offsets in text_blocks(texts):
        starts, ends, bounds = find_words(data, offsets, WHITE_SPACE)
        words = hash_spans(data, starts, ends, lower=True)
        windows = hash_windows(words, shingle)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            yield np.unique(windows[a:b - shingle + 1]) if b - a >= shingle else hash_windows(words[a:b], max(b - a, 1))


def summarise(texts: pa.Array, shingle: int, trees: int) -> pa.Array:
    """Set size, set fingerprint, the trees' first tokens, and the sketch of each text."""
    sizes, prints, lows = [], [], []
    for part in shingle_sets(texts, shingle):
        sizes.append(len(part))
        prints.append((part.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(part + np.uint64(1)))))
        if not len(part):
            lows.append(np.zeros(TOKENS, np.uint64))
        else:
            low = np.full(TOKENS, np.uint64(-1 & 0xFFFFFFFFFFFFFFFF))
            for i in range(0, len(part), 4096):
                np.minimum(low, (part[i:i + 4096, None] * _FACTORS).min(0), out=low)
            lows.append(low)
    tokens = mix(np.array(lows, np.uint64).reshape(-1, TOKENS))
    roots = mix(tokens[:, :trees] + np.arange(trees, dtype=np.uint64)).view(np.int64)
    low, high = np.array(prints, np.uint64).reshape(-1, 2).view(np.int64).T
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(np.ascontiguousarray(low)), pa.array(np.ascontiguousarray(high)),
         pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * trees, pa.int32()), pa.array(roots.ravel())),
         pa.array([row.tobytes() for row in tokens.astype(np.uint8)], pa.binary())],
        names=["n_shingles", "low", "high", "roots", "sketch"])


def branch(members: DataFrame, weight: Column, limit: int, store: RoundStore) -> tuple[DataFrame, DataFrame]:
    """Deal the members of large nodes again; return the small nodes and what no token could split.

    ``members`` has node, id, n_shingles and sketch; weights are summed over a node.
    """
    small = None
    for level in range(LEVELS + 1):
        sizes = members.groupBy("node").agg(F.count("*").alias("docs"), F.sum(weight).alias("weight"))
        sized = members.join(sizes.where("docs > 1"), "node")
        sized = store.save(sized, f"level{level}")
        part = sized.where(F.col("weight") <= limit).drop("docs", "weight")
        small = part if small is None else small.union(part)
        large = sized.where(F.col("weight") > limit)
        if level == LEVELS or large.isEmpty():
            return small, large
        position = [F.pmod(F.xxhash64("node", F.lit(i)), F.lit(TOKENS)).cast("int") for i in range(CHOICES)]
        members = large.drop("docs", "weight").withColumn("node", F.explode(F.array_distinct(F.array(
            *(F.xxhash64("node", p, F.substring("sketch", p + 1, 1)) for p in position)))))


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[int]]]:
    """Tables of whole groups, with the groups' bounds, from batches that are sorted by their first column."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        key = table.column(0).to_numpy()
        cuts = np.flatnonzero(key[1:] != key[:-1]) + 1
        if len(cuts):
            yield table.slice(0, int(cuts[-1])).combine_chunks(), [0, *cuts.tolist()]
            table = table.slice(int(cuts[-1]))
        rest = table
    if rest is not None and len(rest):
        yield rest.combine_chunks(), [0, len(rest)]


def _links(pairs: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    """Links of each first id with the ids beside it."""
    a = np.repeat(np.array([x for x, _ in pairs], np.int64), [len(y) for _, y in pairs])
    return pa.record_batch([pa.array(a), pa.array(np.concatenate([np.zeros(0, np.int64), *(y for _, y in pairs)]))],
                           names=["a", "b"])


def similar_sketches(threshold: int):
    """Function over node members: links of each to the first document it may be similar to."""
    share = threshold / 100
    least = math.floor(TOKENS * share - 6.5 * math.sqrt(TOKENS * share * (1 - share)))

    def compare(ids: np.ndarray, sizes: np.ndarray, sketches: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        left = np.arange(len(ids))
        while len(left) > 1:
            queue, left = [left[0]], left[1:]
            while queue and len(left):
                x = queue.pop()
                alike = (sketches[left] == sketches[x]).sum(1) >= least
                alike &= 100 * np.minimum(sizes[left], sizes[x]) >= threshold * np.maximum(sizes[left], sizes[x])
                if alike.any():
                    reached, left = left[alike], left[~alike]
                    queue += reached.tolist()
                    yield ids[x], ids[reached]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in _whole_groups(batches):
            ids, sizes = table["id"].to_numpy(), table["n_shingles"].to_numpy()
            sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, TOKENS)
            yield _links([x for a, b in pairwise(cuts) for x in compare(ids[a:b], sizes[a:b], sketches[a:b])])

    return run


def similar_sets(threshold: int):
    """Function over groups of full sets: links that connect all that is similar enough."""
    def compare(ids: np.ndarray, sizes: np.ndarray, shingles: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        order = np.argsort(sizes, kind="stable")
        _, numbers = np.unique(shingles, return_inverse=True)
        parts = np.split(numbers, np.cumsum(sizes)[:-1])
        ids, sizes, parts = ids[order], sizes[order], [parts[i] for i in order.tolist()]
        mark = np.zeros(len(numbers), bool)
        left, flat = np.arange(len(ids)), np.concatenate(parts)  # by size, with their shingles
        while len(left) > 1:
            queue = [left[0]]
            left, flat = left[1:], flat[sizes[left[0]]:]
            heads = np.cumsum(sizes[left]) - sizes[left]
            while queue and len(left):
                x = queue.pop()
                bounds = [-(-threshold * sizes[x] // 100), 100 * sizes[x] // threshold + 1]
                low, high = np.searchsorted(sizes[left], bounds)
                if low == high:
                    continue
                near = sizes[left[low:high]]
                mark[parts[x]] = True
                common = np.add.reduceat(mark[flat[heads[low]:heads[high - 1] + near[-1]]], heads[low:high] - heads[low],
                                         dtype=np.int64)
                mark[parts[x]] = False
                alike = np.zeros(len(left), bool)
                alike[low:high] = 100 * common >= threshold * (sizes[x] + near - common)
                if alike.any():
                    reached, flat = left[alike], flat[np.repeat(~alike, sizes[left])]
                    left = left[~alike]
                    heads = np.cumsum(sizes[left]) - sizes[left]
                    queue += reached.tolist()
                    yield ids[x], ids[reached]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in _whole_groups(batches):
            ids, sets = table["id"].to_numpy(), table["shingles"].combine_chunks()
            shingles, at = sets.flatten().to_numpy(), np.concatenate([[0], np.cumsum(pc.list_value_length(sets))])
            yield _links([x for a, b in pairwise(cuts)
                          for x in compare(ids[a:b], np.diff(at[a:b + 1]), shingles[at[a]:at[b]])])

    return run


def _compare(rows: DataFrame, function) -> DataFrame:
    """Apply a function to rows that are dealt out and sorted by their first column."""
    key = rows.columns[0]
    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(function, "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                          threshold: int = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """One row per document: id, n_shingles, and component_id, the smallest id reachable over links."""
    store = RoundStore(docs.sparkSession, "near-duplicates")
    trees = math.ceil(math.log(1 - recall) / math.log(1 - threshold / 100))
    id_ = F.col(id_col).cast("long").alias("id")
    sets = store.save(docs.select(id_, F.arrow_udf(lambda t: summarise(t, shingle, trees), SUMMARY_TYPE)(text_col)
                                  .alias("set")).select("id", "set.*"), "sets")
    classes = (sets.where("id is not null and n_shingles > 0").groupBy("n_shingles", "low", "high")
               .agg(F.min(F.struct("id", "roots", "sketch")).alias("first"))
               .select("low", "high", "n_shingles", "first.*"))
    members = classes.select(F.explode("roots").alias("node"), "id", "n_shingles", "sketch")

    nodes, alike = branch(members, F.lit(1), NODE_DOCS, store)
    maybe = _compare(nodes, similar_sketches(threshold))
    # What shares so many tokens may be similar: it is linked to the node's first document until the sets are compared.
    firsts = alike.groupBy("node").agg(F.min("id").alias("b"))
    maybe = maybe.union(alike.join(firsts, "node").select(F.col("id").alias("a"), "b"))
    groups = store.save(connected(maybe, store), "groups")

    weights = sets.select("id", "n_shingles", "sketch", "roots").join(groups, "id")
    large = store.save(weights.groupBy("root").agg(F.sum("n_shingles").alias("weight"))
                       .where(F.col("weight") > GROUP_SHINGLES).select("root"), "large")
    dealt = groups.join(large, "root", "left_anti").select(F.col("root").alias("node"), "id")
    if not large.isEmpty():
        inside = weights.join(large, "root").select(
            F.explode("roots").alias("node"), "id", "n_shingles", "sketch")
        nodes, alike = branch(inside, F.col("n_shingles"), GROUP_SHINGLES, store)
        dealt = dealt.union(nodes.select("node", "id")).union(_blocks(alike))
    full = F.arrow_udf(lambda t: pa.array([s.view(np.int64) for s in shingle_sets(t, shingle)], pa.list_(pa.int64())),
                       "array<long>")
    known = groups.select("id").distinct()
    texts = docs.select(id_, F.col(text_col).alias("text")).join(known.hint("shuffle_hash"), "id")
    together = dealt.join(texts.select("id", full("text").alias("shingles")), "id").select("node", "id", "shingles")
    links = _compare(together, similar_sets(threshold))

    same = sets.where("id is not null and n_shingles > 0").join(
        classes.select("n_shingles", "low", "high", F.col("id").alias("first")), ["n_shingles", "low", "high"])
    found = connected(links, store)
    roots = same.select("id", "first").join(found.select(F.col("id").alias("first"), "root"), "first", "left").groupBy("id").agg(
        F.min(F.coalesce("root", "first")).alias("root"))
    return sets.select("id", "n_shingles").join(roots, "id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("root", "id").alias("component_id"))


def _blocks(members: DataFrame) -> DataFrame:
    """Nodes that no token could split, as pairs of blocks that are compared exhaustively."""
    blocks = F.ceil(F.col("weight") * 2 / GROUP_SHINGLES).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    return members.select("node", "id", blocks.alias("blocks"), own.alias("own")).select(
        "node", "id", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("node"), "id")

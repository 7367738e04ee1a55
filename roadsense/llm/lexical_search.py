"""Ranked lexical search: the best documents for each query text, exact, by length-ordered impact vectors.

A document's vector has one impact for each term that some query holds, and its inner product
with a query's term weights is the score.  Each task orders its vectors by length and cuts them
into buckets.  A bucket is skipped for every query whose own length times the bucket's greatest
falls short of the score to beat (Cauchy-Schwarz).  Inside a bucket, each coordinate's greatest
impact bounds what frequent terms can add, so only documents with enough of the rarer terms
survive; these are scored exactly in 64-bit integers.  The score to beat is first taken from the
documents with the most query terms, then rises with what a task has found.

Terms are runs of letters, digits and non-ASCII characters, A-Z lower-cased.  Queries are worked
through in parts of at most PART_CHARS characters, so what is broadcast stays small.

Odd input: null and empty texts have no terms and are never found, nor find anything; equal scores
go by the smaller document id; repeated rows are ranked one by one; queries with equal ids are
searched separately.  Other columns of the inputs are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadsense.llm.word_arrays import PUNCTUATION, find_words, hash_spans, text_blocks
from roadsense.operators.iterate import RoundStore

PART_CHARS = 16_000_000
BUCKET = 1024
#: About so many documents give the first scores to beat.
SEEDS = 2000
VECTOR_TYPE = "n_terms long, terms array<int>, counts array<int>"


@dataclass
class Queries:
    """Query texts as term numbers; the weights are filled in once the corpus is counted."""

    ids: list
    vocabulary: np.ndarray  # sorted hashes of all terms
    terms: list[np.ndarray]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    n_docs: int = 0
    n_words: int = 1
    floors: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))  # lowest score worth finding


def _hashed_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Term hashes of blocks of texts, and where each row's begin."""
    for _, data, offsets in text_blocks(texts):
        starts, ends, bounds = find_words(data, offsets, PUNCTUATION)
        yield hash_spans(data, starts, ends, lower=True), bounds


def read_queries(rows: list) -> Queries:
    """Number the terms of (id, text) rows."""
    own = [np.unique(hashes[a:b]) for hashes, bounds in _hashed_terms(pa.array([r[1] for r in rows], pa.large_string()))
           for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    vocabulary = np.unique(np.concatenate([*own, np.zeros(0, np.uint64)]))
    return Queries([r[0] for r in rows], vocabulary, [np.searchsorted(vocabulary, terms) for terms in own])


def count_terms(texts: pa.Array, vocabulary: np.ndarray) -> pa.Array:
    """All terms of each text, and how often it holds each term of the vocabulary."""
    totals, sizes = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
    terms, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
    common = np.zeros(1 << 20, bool)
    common[vocabulary >> np.uint64(44)] = True
    for hashes, bounds in _hashed_terms(texts):
        at = np.flatnonzero(common[hashes >> np.uint64(44)])
        place = np.searchsorted(vocabulary, hashes[at])
        right = vocabulary[np.minimum(place, len(vocabulary) - 1)] == hashes[at] if len(at) else np.zeros(0, bool)
        row = np.searchsorted(bounds, at[right], "right") - 1
        keys, repeats = np.unique(row * len(vocabulary) + place[right], return_counts=True)
        row, term = np.divmod(keys, max(len(vocabulary), 1))
        totals.append(np.diff(bounds))
        sizes.append(np.bincount(row, minlength=len(bounds) - 1))
        terms.append(term.astype(np.int32))
        counts.append(repeats.astype(np.int32))
    ends = pa.array(np.cumsum(np.concatenate(sizes)), pa.int32())
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(totals)), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(terms))),
         pa.ListArray.from_arrays(ends, pa.array(np.concatenate(counts)))], names=["n_terms", "terms", "counts"])


class BestDocuments:
    """The best documents of one task for each query."""

    def __init__(self, queries: Queries, keep: int):
        self.queries, self.keep, self.floors = queries, keep, queries.floors.copy()
        self.lengths = np.array([np.sqrt((queries.weights[t].astype(float) ** 2).sum()) for t in queries.terms])
        self.scores = [np.zeros(0, np.int64) for _ in queries.terms]
        self.docs = [np.zeros(0, np.int64) for _ in queries.terms]

    def add(self, query: int, scores: np.ndarray, docs: np.ndarray) -> None:
        scores, docs = np.concatenate([self.scores[query], scores]), np.concatenate([self.docs[query], docs])
        best = np.lexsort((docs, -scores))[:self.keep]
        self.scores[query], self.docs[query] = scores[best], docs[best]
        if len(best) == self.keep:
            self.floors[query] = max(self.floors[query], scores[best[-1]])

    def search(self, docs: np.ndarray, n_terms: np.ndarray, row: np.ndarray, term: np.ndarray, count: np.ndarray) -> None:
        """Look through the documents; ``row``, ``term`` and ``count`` hold the coordinates, sorted by row and term."""
        q = self.queries
        slack = 50 + 50 * n_terms * q.n_docs // q.n_words
        count = count.astype(np.int64)
        impact = 1_000_000_000 * count // (1000 * count + 20 * slack[row])
        length = np.sqrt(np.bincount(row, impact.astype(float) ** 2, len(docs)))
        by_length = np.argsort(-length, kind="stable")
        sizes = np.bincount(row, minlength=len(docs))
        first = np.cumsum(sizes) - sizes
        for at in range(0, len(docs), BUCKET):
            rows = by_length[at:at + BUCKET]
            wanted = np.flatnonzero((self.lengths * length[rows[0]] * (1 + 1e-9) >= self.floors) & (self.lengths > 0))
            if not len(wanted):
                break  # what follows is shorter still
            own = np.repeat(np.arange(len(rows)), sizes[rows])
            place = np.arange(len(own)) + np.repeat(first[rows] - np.cumsum(sizes[rows]) + sizes[rows], sizes[rows])
            self._search_bucket(wanted, docs[rows], own, term[place], impact[place])

    def _search_bucket(self, wanted: np.ndarray, docs: np.ndarray, own: np.ndarray, term: np.ndarray, impact: np.ndarray):
        weights, n_terms = self.queries.weights, len(self.queries.vocabulary)
        keys = own * n_terms + term  # sorted
        order = np.argsort(term, kind="stable")
        begin = np.searchsorted(term[order], np.arange(n_terms + 1))
        holders = np.diff(begin)
        highest = np.zeros(n_terms, np.int64)
        if len(order):
            highest[holders > 0] = np.maximum.reduceat(impact[order], begin[:-1][holders > 0])
        for query in wanted.tolist():
            terms = self.queries.terms[query]
            terms = terms[np.argsort(-holders[terms], kind="stable")]
            most = np.cumsum(weights[terms] * highest[terms])
            if not len(terms) or most[-1] < self.floors[query]:
                continue
            split = int(np.searchsorted(most, self.floors[query]))  # the terms before it don't suffice alone
            rare = np.concatenate([order[begin[t]:begin[t + 1]] for t in terms[split:]])
            reached = np.bincount(own[rare], (weights[term[rare]] * impact[rare]).astype(float), len(docs))
            rest = most[split - 1] if split else 0
            survivors = np.flatnonzero((reached + rest >= self.floors[query]) & (reached > 0))
            asked = survivors[:, None] * n_terms + terms
            found = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
            scores = (np.where(keys[found] == asked, impact[found], 0) * weights[terms]).sum(1)
            good = scores >= self.floors[query]
            if good.any():
                self.add(query, scores[good], docs[survivors[good]])


def _best(vectors: DataFrame, queries: Broadcast, keep: int) -> DataFrame:
    """The best ``keep`` documents of each query: query, doc_id, score and rank."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(queries.value, keep)
        for batch in batches:
            docs, n_terms, terms, counts = batch.columns
            sizes = np.diff(terms.offsets.to_numpy())
            best.search(docs.to_numpy(), n_terms.to_numpy(), np.repeat(np.arange(len(docs)), sizes),
                        terms.flatten().to_numpy(), counts.flatten().to_numpy())
        found = [len(s) for s in best.scores]
        yield pa.record_batch({"query": pa.array(np.repeat(np.arange(len(found)), found), pa.int32()),
                               "doc_id": np.concatenate([*best.docs, np.zeros(0, np.int64)]),
                               "score": np.concatenate([*best.scores, np.zeros(0, np.int64)])})

    found = vectors.mapInArrow(search, "query int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def _search_part(docs: DataFrame, rows: list, keep: int, id_type: str, store: RoundStore) -> DataFrame:
    spark, queries = docs.sparkSession, read_queries(rows)
    vocabulary = spark.sparkContext.broadcast(queries.vocabulary)
    counted = F.arrow_udf(lambda texts: count_terms(texts, vocabulary.value), VECTOR_TYPE)
    vectors = store.save(docs.select("doc_id", counted("text").alias("v")).select("doc_id", "v.*").where("n_terms > 0"), "vectors")
    size = F.size("terms")
    totals = vectors.agg(F.count("*").alias("docs"), F.sum("n_terms").alias("words")).first()
    queries.n_docs, queries.n_words = totals.docs, totals.words or 1
    holders = np.zeros(len(queries.vocabulary), np.int64)
    for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row a query term
        holders[r["term"]] = r["count"]
    queries.weights = np.array([math.floor(1000 * math.log((2 * totals.docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    queries.floors = np.ones(len(rows), np.int64)

    share = min(1.0, SEEDS / max(totals.docs, 1))
    least = vectors.agg(F.percentile_approx(size, F.lit(1 - share), F.lit(10_000))).first()[0] or 0
    seeds = _best(vectors.where(size >= least), spark.sparkContext.broadcast(queries), keep)
    for r in seeds.where(F.col("rank") == keep).select("query", "score").collect():  # at most one row a query
        queries.floors[r["query"]] = r["score"]
    names = spark.createDataFrame([(i, name) for i, name in enumerate(queries.ids)], f"query int, item_id {id_type}")
    found = _best(vectors.where(size > 0), spark.sparkContext.broadcast(queries), keep)
    return found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, keep: int = 50, part_chars: int = PART_CHARS) -> DataFrame:
    """The ``keep`` highest-scoring documents of each query: item_id, rank, doc_id and score.

    ``docs`` has an integer doc_id and text, ``queries`` item_id and text.
    """
    queries = queries.select("item_id", "text")
    size = queries.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-size // part_chars) or 1
    store = RoundStore(docs.sparkSession, "search")
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    found = [_search_part(docs, queries.where(part == i).collect(), keep, queries.schema["item_id"].dataType.simpleString(), store)
             for i in range(parts)]
    return reduce(DataFrame.unionByName, found)


#: What search returns, in DuckDB's SQL, for a table documents and a table benchmark with unique ids.
SEARCH_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents),
counts AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
sizes AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM counts GROUP BY ALL),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS words FROM sizes),
weights AS (SELECT term, floor(1000 * ln((2.0::DOUBLE * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w
            FROM counts, totals GROUP BY term),
asked AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                       '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark),
scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // words))))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN counts USING (term) JOIN sizes USING (doc_id), totals GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""

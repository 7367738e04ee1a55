"""Quality scores by nearest-neighbour voting in a latent-semantic space.

A text's terms are the three-character patterns of its character classes (letters, capitals,
digits, marks, ...), words said again at once, and its words, hashed; damped and weighted
counts of these are projected on the leading singular directions of the labelled texts.  At most MAX_LABELLED
labelled vectors are broadcast.  Every document is compared with all of them exactly, in
blocks of cosine products, and its nearest neighbours vote with weights that grow with
similarity.

Odd input: a null or empty text has no terms and gets the share of label 1 among the
labelled rows; equal texts get equal scores; without labelled rows the score is null.  All
columns are kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsense.llm.word_arrays import WHITE_SPACE, find_words, hash_spans, text_blocks

#: Labelled rows that are fitted and broadcast, chosen by a hash of their id.
MAX_LABELLED = 8_000
DIMENSIONS, NEIGHBOURS, SHARPNESS = 48, 25, 16
_KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r\x0b\x0c", ".,;:'\"()-",
          "#*$%&|<>", "!?"]
PATTERNS, WORDS = 10 ** 3 + 1, 1024
TERMS = PATTERNS + WORDS


def _classes() -> np.ndarray:
    kinds = np.full(256, 8, np.int64)
    kinds[128:] = 9
    for i, characters in enumerate(_KINDS):
        kinds[list(characters.encode())] = i
    return kinds


CLASSES = _classes()


def count_terms(texts: pa.Array):
    """For blocks of rows: first row, and a row of damped term counts for each text."""
    for first, data, offsets in text_blocks(texts):
        n = len(offsets) - 1
        row, kinds = np.repeat(np.arange(n), np.diff(offsets)), CLASSES[data]
        whole = row[2:] == row[:-2]
        codes = (row[2:] * TERMS + kinds[:-2] * 100 + kinds[1:-1] * 10 + kinds[2:])[whole]
        counts = np.bincount(codes, minlength=n * TERMS).reshape(n, TERMS).astype(np.float32)
        starts, ends, bounds = find_words(data, offsets, WHITE_SPACE)
        words = hash_spans(data, starts, ends)
        again = np.flatnonzero(words[1:] == words[:-1]) + 1
        owner = np.searchsorted(bounds, again, "right") - 1
        counts[:, PATTERNS - 1] = 4 * np.bincount(owner[again > bounds[owner]], minlength=n)
        owner = np.searchsorted(bounds, np.arange(len(words)), "right") - 1
        slots = (words % WORDS).astype(np.int64)
        counts[:, PATTERNS:] = np.bincount(owner * WORDS + slots, minlength=n * WORDS).reshape(n, WORDS)
        yield first, np.log1p(counts)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass
class Neighbours:
    """Term weights, latent directions, and the labelled vectors."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, terms: np.ndarray, labels: np.ndarray) -> Neighbours:
        weights = np.log((1 + len(terms)) / (1 + (terms > 0).sum(0))).astype(np.float32) + 1
        weighted = _unit(terms * weights)
        _, directions = np.linalg.eigh(weighted.T @ weighted)
        directions = np.ascontiguousarray(directions[:, ::-1][:, :DIMENSIONS])
        return cls(weights, directions, _unit(weighted @ directions), labels.astype(np.float32))

    def score(self, texts: pa.Array) -> pa.Array:
        """Share of label 1 in the votes of each text's nearest neighbours."""
        if not len(self.labels):
            return pa.nulls(len(texts), pa.float64())
        scores = np.full(len(texts), self.labels.mean(), np.float64)
        k = min(NEIGHBOURS, len(self.labels))
        for first, terms in count_terms(texts):
            some = np.flatnonzero(terms.any(1))
            for rows in np.array_split(some, len(some) // 512 + 1):
                cosines = _unit(_unit(terms[rows] * self.weights) @ self.directions) @ self.vectors.T
                nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
                votes = np.clip(np.take_along_axis(cosines, nearest, 1).astype(np.float64), 0.01, 1) ** SHARPNESS
                scores[first + rows] = np.clip((votes * self.labels[nearest]).sum(1) / votes.sum(1), 0, 1)
        return pa.array(scores)


def fit_neighbours(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality", max_rows: int = MAX_LABELLED) -> Neighbours:
    """Fit on at most ``max_rows`` labelled documents."""
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_rows))

    def terms(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for _, block in count_terms(texts) for row in block], pa.binary())

    rows = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(chosen), "_id")
            .select("_id", "_label", F.arrow_udf(terms, "binary")("_text").alias("terms")).toArrow())
    rows = rows.sort_by("_id")  # the order of arrival must not matter
    found = np.frombuffer(b"".join(rows["terms"].to_pylist()), np.float32).reshape(-1, TERMS)
    return Neighbours.fit(found, rows["_label"].to_numpy())


def score_quality(docs: DataFrame, model: Neighbours, text_col: str = "text", out_col: str = "score") -> DataFrame:
    """The documents with the probability of label 1."""
    known = docs.sparkSession.sparkContext.broadcast(model)
    return docs.withColumn(out_col, F.arrow_udf(lambda t: known.value.score(t), "double")(docs[text_col]))

"""Spelling variants: groups the words of a corpus that differ by one letter under their commonest form.

A word is near another if one inserted, deleted or replaced letter turns it into that one.  The
vocabulary goes into Bloom filters, one shard for each word length, whose blocks of 512 bits are
broadcast.  Every word tries its one-letter deletions and replacements against the shard of the
right length; only what the filter lets through is shuffled and joined with the vocabulary, which
removes false positives.  An insertion is the other word's deletion, so each pair is found once.
The filters hold PASS_WORDS words at most; a larger vocabulary takes several passes.

Each word points to its commonest near word if that is at least RATIO times as common, and to the
word at the end of that chain, its root.

Words are runs of A-Z, a-z and U+00C0 to U+00FF; A-Z are lower-cased.  Odd input: null and empty texts
have no words, repeated rows count again, equally common forms go by code-point order, and an empty
vocabulary gives an empty table.  Other columns than the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsense.llm.pretokens import Numbering
from roadsense.llm.word_arrays import BASE, BASE_INVERSE, find_words, hash_spans, mix, text_blocks
from roadsense.operators.iterate import RoundStore

MIN_LETTERS, MIN_COUNT, RATIO = 5, 3, 2
#: Words of this length or longer share a shard.
LAST_SHARD = 64
#: A block of eight 64-bit lanes, one bit in each for a word, serves so many words.
BLOCK_WORDS = 32
#: Words in the filters of one pass: two bytes each are broadcast.
PASS_WORDS = 50_000_000
#: Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 1_000_000
_LETTERS = np.array([b < 128 and chr(b).isalpha() for b in range(256)], np.uint8)
_VALUES = np.random.default_rng(3).integers(1, 1 << 63, 256, dtype=np.uint64)
_ONE, _BACK = np.uint64(1), np.uint64(BASE_INVERSE)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words in UTF-8 bytes, and where each row's begin."""
    inside = _LETTERS[data]
    accented = np.flatnonzero(data == 0xC3)  # first byte of U+00C0 to U+00FF
    inside[accented] = inside[accented + 1] = 1
    return find_words(inside, offsets, np.array([True, False]))


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS) -> DataFrame:
    """word and n: how often each word of ``min_letters`` or more stands in the texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, words, counts = Numbering(), [], np.zeros(0, np.int64)

        def counted() -> Iterator[pa.RecordBatch]:
            for i in range(0, len(words), 50_000):
                yield pa.record_batch({"word": pa.array(words[i:i + 50_000], pa.binary()).cast(pa.string()),
                                       "n": counts[i:i + 50_000]})

        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0)):
                starts, ends, _ = word_spans(data, offsets)
                letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                long = letters[ends] - letters[starts] >= min_letters
                starts, ends = starts[long], ends[long]
                numbers, some = seen.number(hash_spans(data, starts, ends, lower=True))
                text = data.tobytes()
                words += [text[a:b].lower() for a, b in zip(starts[some].tolist(), ends[some].tolist(), strict=True)]
                found = np.bincount(numbers, minlength=len(words))
                found[:len(counts)] += counts
                counts = found
                if len(words) > COUNTED_WORDS:
                    yield from counted()
                    seen, words, counts = Numbering(), [], np.zeros(0, np.int64)
        yield from counted()

    return docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _power(i: int) -> np.uint64:
    return np.uint64(pow(BASE, i, 1 << 64))


def _hash_letters(letters: np.ndarray) -> np.ndarray:
    """Sums that tell words of one length apart; each row holds a word's Latin-1 bytes."""
    total = np.zeros(len(letters), np.uint64)
    for i, column in enumerate(letters.T):
        total += _VALUES[column] * _power(i)
    return total


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of all words of one length, and their letters."""
    encoded = [w.encode("latin-1") for w in words.to_pylist()]
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        yield rows, np.frombuffer(b"".join([encoded[i] for i in rows]), np.uint8).reshape(-1, size)


@dataclass
class Shards:
    """Where the blocks of each word length begin, and the blocks' bits."""

    first: np.ndarray
    passes: int
    part: int = 0
    blocks: np.ndarray | None = None

    def place(self, sums: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each word is in this pass, its block, and the hash that sets its bits."""
        shard, hashes = min(length, LAST_SHARD), mix(sums)
        size = np.uint64(self.first[shard + 1] - self.first[shard])
        block = ((hashes >> np.uint64(32)) * size >> np.uint64(32)).astype(np.int64) + self.first[shard]
        return (hashes & np.uint64(0xFFFF)) % np.uint64(self.passes) == self.part, block, mix(hashes)

    def holds(self, sums: np.ndarray, length: int) -> np.ndarray:
        """Whether the filter may hold words with these sums."""
        shard = min(length, LAST_SHARD)
        if self.first[shard] == self.first[shard + 1]:
            return np.zeros(sums.shape, bool)
        flat = sums.ravel()
        inside, block, bits = self.place(flat, length)
        at = np.flatnonzero(inside)
        for lane in range(8):  # few get past the first lanes
            bit = bits[at] >> np.uint64(6 * lane) & np.uint64(63)
            at = at[(self.blocks[block[at], lane] >> bit & _ONE).astype(bool)]
        found = np.zeros(len(flat), bool)
        found[at] = True
        return found.reshape(sums.shape)


def fill_shards(words: DataFrame, shards: Shards) -> Shards:
    """Set the bits of every word of this pass; words that share a block are joined on the cluster."""
    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in _by_length(batch.column(0)):
                inside, block, hashes = shards.place(_hash_letters(letters), letters.shape[1])
                lanes = {f"lane{i}": (_ONE << (hashes[inside] >> np.uint64(6 * i) & np.uint64(63))).view(np.int64)
                         for i in range(8)}
                yield pa.record_batch({"block": block[inside], **lanes})

    names = [f"lane{i}" for i in range(8)]
    rows = words.select("word").mapInArrow(bits, "block long, " + ", ".join(f"{n} long" for n in names))
    filled = rows.groupBy("block").agg(*(F.bit_or(n).alias(n) for n in names)).toArrow()  # bounded by PASS_WORDS
    blocks = np.zeros((shards.first[-1], 8), np.uint64)
    blocks[filled["block"].to_numpy()] = np.stack([filled[n].to_numpy() for n in names], 1).view(np.uint64)
    return Shards(shards.first, shards.passes, shards.part, blocks)


def try_edits(words: DataFrame, shards: Broadcast, alphabet: np.ndarray) -> DataFrame:
    """word, n and other: the one-letter edits that the filter lets through."""
    def edit(letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        length, total = letters.shape[1], _hash_letters(letters)
        before = np.zeros(len(letters), np.uint64)
        for i in range(length):
            own, power = letters[:, i], _power(i)
            term = _VALUES[own] * power
            new = np.ones(len(letters), bool) if i == 0 else own != letters[:, i - 1]  # "aab" loses an "a" only once
            shorter = before + (total - before - term) * _BACK
            row = np.flatnonzero(new & shards.value.holds(shorter, length - 1))
            yield row, np.delete(letters[row], i, 1)
            replaced = (total - term)[:, None] + _VALUES[alphabet] * power
            row, letter = np.nonzero((alphabet > own[:, None]) & shards.value.holds(replaced, length))
            changed = letters[row]
            changed[:, i] = alphabet[letter]
            yield row, changed
            before = before + term

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, letters in _by_length(batch.column(0)):
                for row, edits in edit(letters):
                    if len(row):
                        text = edits.tobytes().decode("latin-1")
                        size = edits.shape[1]
                        others = [text[i:i + size] for i in range(0, len(text), size)]
                        sources = batch.take(pa.array(rows[row]))
                        yield pa.record_batch({"word": sources["word"], "n": sources["n"], "other": pa.array(others, pa.string())})

    return words.select("word", "n").mapInArrow(run, "word string, n long, other string")


def near_words(words: DataFrame, pass_words: int = PASS_WORDS) -> DataFrame:
    """Pairs of near words, each pair once: word, n, other and other_n."""
    spark = words.sparkSession
    lengths = words.groupBy(F.least(F.length("word"), F.lit(LAST_SHARD)).alias("size")).count().collect()
    sizes = np.zeros(LAST_SHARD + 2, np.int64)
    for r in lengths:
        sizes[r["size"] + 1] = r["count"]
    passes = max(1, -(-int(sizes.sum()) // pass_words))
    first = np.cumsum(-(-sizes // (BLOCK_WORDS * passes)))
    used = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("c")).where("c <> ''").distinct().collect()
    alphabet = np.array(sorted(ord(r.c) for r in used), np.uint8)  # 90 letters at most
    found = []
    for part in range(passes):
        filled = spark.sparkContext.broadcast(fill_shards(words, Shards(first, passes, part)))
        found.append(try_edits(words, filled, alphabet))
    known = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    return reduce(DataFrame.union, found).join(known, "other")


def follow_forms(forms: DataFrame, store: RoundStore) -> DataFrame:
    """word and root: the end of each chain of ``word`` and ``form``; each round doubles the steps taken."""
    links = store.save(forms.select("word", F.col("form").alias("root")))
    while True:
        on = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = links.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        further = store.save(further)
        if further.where("moved").isEmpty():
            return further.select("word", "root")
        links = further.select("word", "root")


def spelling_variants(docs: DataFrame, text_col: str = "text", min_count: int = MIN_COUNT,
                      pass_words: int = PASS_WORDS) -> DataFrame:
    """Each word with its count, near words, form and root: word, form, root, n, n_near and form_n."""
    store = RoundStore(docs.sparkSession, "spelling", keep=2)
    words = store.save(count_words(docs, text_col).where(F.col("n") >= min_count), "words")
    both = F.explode(F.array(F.struct("word", "other", F.col("other_n").alias("n")),
                             F.struct(F.col("other").alias("word"), F.col("word").alias("other"), "n")))
    near = near_words(words, pass_words).select(both.alias("p")).select("p.*").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("n"), "other")).alias("best"))
    common = -F.col("best.n") >= RATIO * F.col("n")
    formed = store.save(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("best.other")).alias("form"), F.when(common, -F.col("best.n")).alias("form_n")), "forms")
    roots = follow_forms(formed.where("form is not null"), store)
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

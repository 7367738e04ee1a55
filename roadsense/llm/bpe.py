"""Byte-level BPE encoding and decoding in batched numpy merge rounds.

The distinct pre-tokens of a batch lie in one flat array of symbols.  In each
round every word merges its lowest-ranked pair wherever it stands; ranks are found
by binary search over the sorted pair keys, and only the pairs beside a merge are looked
up again.  Words without a known pair are done.  Words of over LONG_WORD bytes merge one
rank after the other, so that their time grows with their length only.
A vocabulary file is read once and broadcast (a few MB).

Odd input: null and empty texts have no tokens and decode to an empty text; a
text of any length is encoded whole; the strings of added tokens become their ids.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F

from roadsense.llm.pretokens import PretokenPool

NO_PAIR = np.iinfo(np.int32).max
#: Longer pre-tokens, in bytes, merge one rank after the other.
LONG_WORD = 256


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


@dataclass
class Merges:
    """Merge rules, sorted by their pair of tokens."""

    pairs: np.ndarray  # left << 32 | right
    ranks: np.ndarray
    merged: np.ndarray

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged token of each pair; NO_PAIR where no rule has it."""
        keys = left.astype(np.int64) << 32 | right
        place = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[place] == keys, self.ranks[place], NO_PAIR), self.merged[place]


@dataclass
class Vocabulary:
    """Merge rules and token bytes."""

    byte_ids: np.ndarray  # token of each single byte
    merges: Merges
    token_bytes: list[bytes]
    added: dict[str, int]
    pool: PretokenPool | None = None  # what this process has encoded already
    tokens: pa.Array | None = None


def load_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE vocabulary in the JSON form of the tokenizers library from the driver's disk."""
    content = json.loads(Path(path).read_text(encoding="utf-8"))
    ids = content["model"]["vocab"]
    symbols = byte_symbols()
    code = {s: b for b, s in enumerate(symbols)}
    added = {t["content"]: t["id"] for t in content["added_tokens"]}
    token_bytes = [b""] * (max([*ids.values(), *added.values()]) + 1)
    for token, i in ids.items():
        token_bytes[i] = bytes(code[c] for c in token)
    for token, i in added.items():
        token_bytes[i] = token.encode()
    merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
    pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
    order = np.argsort(pairs)
    merged = np.array([ids[a + b] for a, b in merges], np.int32)[order]
    return Vocabulary(np.array([ids[s] for s in symbols], np.int32), Merges(pairs[order], order.astype(np.int32), merged),
                      token_bytes, added)


def every_other(joined: np.ndarray) -> np.ndarray:
    """Of places in a row, which merge: every other one from the left of each run; ``joined`` ties each to the next."""
    new_run = np.concatenate([[True], ~joined])
    index = np.arange(len(new_run))
    return (index - np.maximum.accumulate(np.where(new_run, index, 0))) % 2 == 0


def merge_long(tokens: np.ndarray, merges: Merges, one_by_one: set[int] | None = None) -> np.ndarray:
    """Tokens of one long word: its pairs wait by rank, and the lowest rank merges wherever it stands.

    Ranks in ``one_by_one`` may give way to a lower one after each merge, so only their leftmost pair merges at a time.
    """
    tokens, n = tokens.copy(), len(tokens)
    after, before = np.arange(1, n + 1), np.arange(-1, n)
    ranks, merged = np.full(n, NO_PAIR, np.int32), np.zeros(n, np.int32)
    waiting: dict[int, list[np.ndarray]] = {}
    heap: list[int] = []

    def look_up(at: np.ndarray) -> None:
        ranks[at], merged[at] = merges.find(tokens[at], tokens[after[at]])
        at = at[ranks[at] < NO_PAIR]
        at = at[np.argsort(ranks[at], kind="stable")]
        for same in np.split(at, np.flatnonzero(np.diff(ranks[at])) + 1) if len(at) else ():
            rank = int(ranks[same[0]])
            if rank not in waiting:
                waiting[rank] = []
                heappush(heap, rank)
            waiting[rank].append(same)

    look_up(np.arange(n - 1))
    heapify(heap)
    while heap:
        rank = heappop(heap)
        at = np.unique(np.concatenate(waiting.pop(rank)))
        at = at[ranks[at] == rank]
        if not len(at):
            continue
        if one_by_one and rank in one_by_one:
            if len(at) > 1:
                waiting[rank] = [at[1:]]
                heappush(heap, rank)
            at = at[:1]
        at = at[every_other(after[at[:-1]] == at[1:])]
        gone = after[at]
        tokens[at] = merged[at]
        tokens[gone] = -1
        ranks[gone] = ranks[at] = NO_PAIR
        after[at] = after[gone]
        before[after[at]] = at
        beside = np.unique(np.concatenate([before[at], at]))
        beside = beside[beside >= 0]
        ranks[beside] = NO_PAIR
        look_up(beside[after[beside] < n])
    return tokens[tokens >= 0]


def merge_words(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all words in one array, and where each word's tokens begin."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    tokens = vocabulary.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
    owner = np.repeat(np.arange(len(words)), lengths)
    ends, merges = np.cumsum(lengths), vocabulary.merges
    done: list[tuple[np.ndarray, np.ndarray]] = []
    for i in np.flatnonzero(lengths > LONG_WORD).tolist():
        merged = merge_long(tokens[ends[i] - lengths[i]:ends[i]], merges)
        done.append((np.full(len(merged), i), merged))
    short = lengths[owner] <= LONG_WORD
    tokens, owner = tokens[short], owner[short]

    ranks, merged = np.full(len(tokens), NO_PAIR, np.int32), np.zeros(len(tokens), np.int32)
    stale = np.arange(len(tokens))
    while len(tokens):
        stale = stale[stale < len(tokens) - 1]
        ranks[-1] = NO_PAIR
        found, merged[stale] = merges.find(tokens[stale], tokens[stale + 1])
        ranks[stale] = np.where(owner[stale] == owner[stale + 1], found, NO_PAIR)
        heads = np.flatnonzero(np.concatenate([[True], owner[:-1] != owner[1:]]))
        least = np.repeat(np.minimum.reduceat(ranks, heads), np.diff(np.append(heads, len(tokens))))
        keep = least < NO_PAIR
        if not keep.all():
            done.append((owner[~keep], tokens[~keep]))
        take = np.flatnonzero(keep & (ranks == least))
        if len(take):
            take = take[every_other(np.diff(take) == 1)]
        tokens[take] = merged[take]
        keep[take + 1] = False
        beside = np.zeros(len(tokens), bool)
        beside[take] = True
        beside = beside[keep]
        beside[:-1] |= beside[1:]
        stale = np.flatnonzero(beside)
        tokens, owner, ranks, merged = tokens[keep], owner[keep], ranks[keep], merged[keep]
    if not done:
        return np.zeros(0, np.int32), np.zeros(len(words) + 1, np.int64)
    owners, tokens = map(np.concatenate, zip(*done, strict=True))
    order = np.argsort(owners, kind="stable")
    return tokens[order].astype(np.int32), np.searchsorted(owners[order], np.arange(len(words) + 1))


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Token ids of each text."""
    if vocabulary.pool is None:
        vocabulary.pool = PretokenPool(lambda words: merge_words(words, vocabulary), vocabulary.added)
    return vocabulary.pool.encode(texts)


def join_tokens(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """The bytes of each list of token ids; ``tokens`` holds the bytes of every id."""
    flat = tokens.take(ids.flatten())
    _, at, data = flat.buffers()
    bounds = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))])
    ends = np.frombuffer(at, np.int64)[bounds] if len(flat) else np.zeros(len(bounds), np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends.tobytes()), data or pa.py_buffer(b"")])


def decode_ids(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """The text of each list of token ids; bytes that aren't UTF-8 become U+FFFD."""
    if vocabulary.tokens is None:
        vocabulary.tokens = pa.array(vocabulary.token_bytes, pa.large_binary())
    joined = join_tokens(ids, vocabulary.tokens)
    try:
        return joined.cast(pa.large_string()).cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([t.decode("utf-8", "replace") for t in joined.to_pylist()], pa.string())


def encode(text: Column | str, vocabulary: Broadcast) -> Column:
    """Column of token ids."""
    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([encode_texts(texts[i:i + 2048], vocabulary.value)
                                 for i in range(0, max(len(texts), 1), 2048)])

    return F.arrow_udf(run, "array<int>")(text)


def decode(ids: Column | str, vocabulary: Broadcast) -> Column:
    """Column of the texts that the token ids stand for."""
    def run(rows: pa.Array) -> pa.Array:
        return pa.concat_arrays([decode_ids(rows[i:i + 256], vocabulary.value)
                                 for i in range(0, max(len(rows), 1), 256)])

    return F.arrow_udf(run, "string")(ids)

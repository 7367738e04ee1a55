"""Byte-level BPE encoding and decoding by recursive SQL inside each partition.

A rank vocabulary lists byte strings; a pair of tokens merges if their bytes together are
listed, and the lowest rank goes first.  Every Spark task gives the distinct pre-tokens of
its texts to an in-process DuckDB: the positions of each word's tokens join the table of
pairs, the leftmost pair of lowest rank becomes one token, and this repeats until no pair
is left.  To decode, distinct runs of tokens join the table of tokens, and their bytes are
aggregated in order.  Both remember what they have met.

The recursion takes one step for each merge of a word, so words of over LONG_WORD bytes are
merged with linked positions instead, with the same result.

Odd input: null and empty texts have no tokens and decode to no bytes; texts and words of any
length are encoded whole; repeated rows are encoded alike.  There are no special tokens.
"""

from __future__ import annotations

from base64 import b64decode
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F

from roadsense.llm.bpe import LONG_WORD, Merges, join_tokens, merge_long
from roadsense.llm.pretokens import REMEMBER, Numbering, PretokenPool
from roadsense.llm.word_arrays import hash_spans

#: Words or runs of tokens in one query, which bounds its memory.
PER_QUERY = 20_000

ENCODE = """
WITH RECURSIVE step(word, tokens) AS (
    SELECT word, CASE WHEN id IS NULL THEN bytes ELSE [id] END
    FROM words LEFT JOIN tokens USING (text)
  UNION ALL
    SELECT word, tokens[:(best & 65535) - 1] || [(best >> 16)::INT] || tokens[(best & 65535) + 2:]
    FROM (SELECT word, any_value(tokens) AS tokens, min(merged::BIGINT << 16 | i) AS best
          FROM (SELECT word, tokens, unnest(range(1, len(tokens))) AS i FROM step)
          JOIN merges ON pair = (tokens[i]::BIGINT << 32 | tokens[i + 1])
          GROUP BY word)
)
SELECT arg_min(tokens, len(tokens)) AS tokens FROM step GROUP BY word ORDER BY word
"""

DECODE = """
SELECT unhex(string_agg(hex, '' ORDER BY i)) AS bytes
FROM (SELECT run, unnest(ids) AS id, generate_subscripts(ids, 1) AS i FROM runs) JOIN tokens USING (id)
GROUP BY run ORDER BY run
"""


@dataclass
class RankVocabulary:
    """Tokens by id, and every pair of tokens that makes another."""

    token_bytes: list[bytes]
    merges: Merges
    one_by_one: set[int]  # tokens that may be followed by a merge of lower rank
    worker: RelationalBpe | None = None


def load_ranks(path: str) -> RankVocabulary:
    """Read a file of base64 tokens and their ranks from the driver's disk."""
    ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())}
    token_bytes = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        token_bytes[rank] = token
    rows = np.array([(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t))
                     if t[:i] in ranks and t[i:] in ranks], np.int64).reshape(-1, 3)
    pairs = rows[:, 0] << 32 | rows[:, 1]
    order = np.argsort(pairs)
    merged = rows[order, 2].astype(np.int32)
    lower = (rows[:, :2] > rows[:, 2:]) & (np.array([len(t) for t in token_bytes])[rows[:, :2]] > 1)
    return RankVocabulary(token_bytes, Merges(pairs[order], merged, merged), set(rows[:, :2][lower].tolist()))


class RelationalBpe:
    """Encodes words and decodes runs of tokens with DuckDB, in the process of one Spark worker."""

    def __init__(self, vocabulary: RankVocabulary):
        self.vocabulary = vocabulary
        self.byte_ids = np.array([vocabulary.token_bytes.index(bytes([b])) for b in range(256)], np.int32)
        self.database = duckdb.connect(config={"threads": 1})
        listed = [i for i, t in enumerate(vocabulary.token_bytes) if t]
        given = pa.table({"id": pa.array(listed, pa.int32()),
                          "text": pa.array([vocabulary.token_bytes[i] for i in listed], pa.binary())})
        self.database.register("given", given)
        self.database.execute("CREATE TABLE tokens AS SELECT *, hex(text) AS hex FROM given")
        given = pa.table({"pair": vocabulary.merges.pairs, "merged": vocabulary.merges.merged})
        self.database.register("given", given)
        self.database.execute("CREATE TABLE merges AS FROM given")
        self.pool = PretokenPool(self.encode_words)
        self.forget_runs()

    def query(self, sql: str, **tables: pa.Table) -> pa.Table:
        for name, table in tables.items():
            self.database.register(name, table)
        found = self.database.sql(sql).to_arrow_table()
        for name in tables:
            self.database.unregister(name)
        return found

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words in one array, and where each word's tokens begin."""
        found = []
        for i in range(0, len(words), PER_QUERY):
            some = words[i:i + PER_QUERY]
            short = [w if len(w) <= LONG_WORD else b"" for w in some]
            ends = np.cumsum([0, *map(len, short)])
            ids = self.byte_ids[np.frombuffer(b"".join(short), np.uint8)]
            found += self.query(ENCODE, words=pa.table({
                "word": pa.array(range(len(some)), pa.int32()), "text": pa.array(short, pa.binary()),
                "bytes": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))}))["tokens"].chunks
        tokens = pa.concat_arrays(found)
        lengths = pc.list_value_length(tokens).to_numpy(zero_copy_only=False).astype(np.int64)
        flat, first = tokens.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lengths)])
        for i in [i for i, w in enumerate(words) if len(w) > LONG_WORD]:
            long = self.byte_ids[np.frombuffer(words[i], np.uint8)]
            long = merge_long(long, self.vocabulary.merges, self.vocabulary.one_by_one)
            flat = np.insert(flat, first[i], long)
            first[i + 1:] += len(long)
        return flat, first

    def forget_runs(self) -> None:
        self.runs, self.run_bytes = Numbering(), pa.array([], pa.large_binary())
        self.opens = np.array([t[:1] < b"A" for t in self.vocabulary.token_bytes])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each list of tokens.  Runs of tokens begin at spaces, digits and most punctuation."""
        if len(self.run_bytes) > REMEMBER:
            self.forget_runs()
        flat = ids.flatten().to_numpy(zero_copy_only=False).astype(np.int32)
        rows = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])
        begins = self.opens[flat]
        begins[rows[rows < len(flat)]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(flat))[:len(starts)]
        numbers, some = self.runs.number(hash_spans(flat.view(np.uint8), 4 * starts, 4 * ends))
        for i in range(0, len(some), PER_QUERY):
            new = [flat[a:b] for a, b in zip(starts[some[i:i + PER_QUERY]], ends[some[i:i + PER_QUERY]], strict=True)]
            bounds = pa.array(np.cumsum([0, *map(len, new)]), pa.int32())
            found = self.query(DECODE, runs=pa.table({
                "run": pa.array(range(len(new)), pa.int32()),
                "ids": pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(new)))}))["bytes"]
            self.run_bytes = pa.concat_arrays([self.run_bytes, *found.cast(pa.large_binary()).chunks])
        runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, rows), pa.int32()), pa.array(numbers))
        return join_tokens(runs, self.run_bytes)


def _worker(vocabulary: Broadcast) -> RelationalBpe:
    if vocabulary.value.worker is None:
        vocabulary.value.worker = RelationalBpe(vocabulary.value)
    return vocabulary.value.worker


def encode(text: Column | str, vocabulary: Broadcast) -> Column:
    """Column of token ids.  ``vocabulary`` is a broadcast RankVocabulary."""
    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_worker(vocabulary).pool.encode(texts[i:i + 2048])
                                 for i in range(0, max(len(texts), 1), 2048)])

    return F.arrow_udf(run, "array<int>")(text)


def decode(ids: Column | str, vocabulary: Broadcast) -> Column:
    """Column of the bytes that the token ids stand for."""
    def run(rows: pa.Array) -> pa.Array:
        return pa.concat_arrays([_worker(vocabulary).decode(rows[i:i + 256])
                                 for i in range(0, max(len(rows), 1), 256)]).cast(pa.binary())

    return F.arrow_udf(run, "binary")(ids)

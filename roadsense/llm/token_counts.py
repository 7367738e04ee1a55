"""Token counts under a unigram vocabulary, by dynamic programming shared over a trie.

The best split of a word into pieces is found from its best splits up to each character.
These forward scores depend on the word's beginning only, so the distinct pre-tokens of a
batch form a trie whose nodes are scored once; the node where a pre-token ends holds its
token count.  A pre-token is a run without white space, with the mark U+2581 before it.

A character that no piece covers counts one token for each of its bytes.  Equal scores go
to the longest last piece.  Odd input: null, empty and blank texts have no tokens; texts
and words of any length are counted whole; repeated rows are counted alike.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from itertools import takewhile

import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
find_words = re.compile(r"[^\x20\x09-\x0D]+").findall
#: Pre-tokens that a worker remembers between batches.
REMEMBER = 400_000


def load_scores(path: str) -> dict[str, float]:
    """Pieces of a sentencepiece model with log probabilities that fall with their rank, as Zipf's law has it."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(len(model))
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / (i + 1) for i in range(len(pieces))))
    return {piece: -math.log(i + 1) - total for i, piece in enumerate(pieces)}


class PieceCounter:
    """Counts tokens of pre-tokens and remembers them."""

    def __init__(self, scores: dict[str, float]):
        self.scores, self.longest = scores, max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - 10
        self.counts: dict[str, int] = {}

    def learn(self, words: Iterable[str]) -> None:
        """Walk the trie of the words depth first; ``best`` and ``tokens`` hold the scores on the way to the node."""
        best, tokens, previous = [0.0], [0], ""
        for word in sorted(words):
            marked = SPACE + word
            shared = sum(1 for _ in takewhile(lambda x: x[0] == x[1], zip(previous, marked, strict=False)))
            del best[shared + 1:], tokens[shared + 1:]
            for end in range(shared + 1, len(marked) + 1):
                top, n = -math.inf, 0
                for start in range(max(0, end - self.longest), end):
                    score = self.scores.get(marked[start:end])
                    if score is not None and best[start] + score > top:
                        top, n = best[start] + score, tokens[start] + 1
                if n == 0:
                    size = len(marked[end - 1].encode("utf-8", "replace"))
                    top, n = best[end - 1] + size * self.unknown, tokens[end - 1] + size
                best.append(top)
                tokens.append(n)
            self.counts[word] = tokens[-1]
            previous = marked

    def count(self, texts: pa.Array) -> pa.Array:
        """Words and tokens of each text."""
        words = [find_words(t) if t else [] for t in texts.to_pylist()]
        if len(self.counts) > REMEMBER:
            self.counts = {}
        self.learn(set().union(*words) - self.counts.keys())
        return pa.StructArray.from_arrays(
            [pa.array(map(len, words), pa.int64()),
             pa.array((sum(map(self.counts.__getitem__, w)) for w in words), pa.int64())], names=["n_words", "n_tokens"])


def count_tokens(text: Column | str, counter: Broadcast) -> Column:
    """Struct column: n_words and n_tokens.  ``counter`` is a broadcast PieceCounter."""
    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([counter.value.count(texts[i:i + 1024]) for i in range(0, max(len(texts), 1), 1024)])

    return F.arrow_udf(run, "n_words long, n_tokens long")(text)

"""Pre-tokens of many texts at once, and a pool that encodes each distinct one only once.

Byte-level vocabularies split a text into pre-tokens before they encode it: English
contractions, runs of letters, of digits or of other characters with the one space before
them, and white space.  The borders are found in the UTF-8 bytes of a whole block of texts
by comparing the kinds of neighbouring characters, which gives what the pattern SPLIT gives.

Pre-tokens are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from roadsense.llm.word_arrays import hash_spans, text_blocks

#: The usual split pattern of byte-level BPE vocabularies.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
OTHER, WHITE, LETTER, NUMBER = range(4)
#: Distinct pre-tokens that a worker remembers between batches.
REMEMBER = 2_000_000


@cache
def character_kinds() -> np.ndarray:
    """Kind of every code point."""
    text = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    kinds = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((WHITE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for run in regex.finditer(pattern, text):
            kinds[ord(text[run.start()]):ord(text[run.end() - 1]) + 1] = kind
    return kinds


def _byte_kinds(data: np.ndarray) -> np.ndarray:
    """Kind of the character that each byte belongs to."""
    table = character_kinds()
    kinds = table[:256][data]
    lead = np.flatnonzero(data >= 0xC0)
    sizes = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
    for size, mask in ((2, 0x1F), (3, 0x0F), (4, 0x07)):
        at = lead[sizes == size]
        code = (data[at] & mask).astype(np.int64)
        for i in range(1, size):
            code = code << 6 | data[at + i] & 0x3F
        for i in range(size):
            kinds[at + i] = table[code]
    return kinds


def pretoken_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pre-tokens of all rows begin; each reaches to the next one's start."""
    if not len(data):
        return np.zeros(0, np.int64)
    kinds = _byte_kinds(data)
    edges = offsets[offsets < len(data)]
    row_start = np.zeros(len(data) + 4, bool)
    row_start[edges] = row_start[len(data):] = True
    start = np.ones(len(data) + 4, bool)
    start[1:len(data)] = kinds[1:] != kinds[:-1]
    start[edges] = True

    # the last character of white space before something else stands alone, or joins it if it is a space
    after = np.flatnonzero(start[1:len(data)] & ~row_start[1:len(data)] & (kinds[:-1] == WHITE)) + 1
    last = after - 1
    while len(inner := np.flatnonzero((data[last] & 0xC0) == 0x80)):
        last[inner] -= 1
    start[last] = True
    start[after[data[last] == 32]] = False

    # a lone apostrophe takes the letters of a contraction
    quote = np.flatnonzero((data[:-1] == 39) & start[:len(data) - 1] & (kinds[1:] == LETTER) & ~row_start[1:len(data)])
    if len(quote):
        padded = np.concatenate([data, np.zeros(2, np.uint8)])
        one, two = padded[quote + 1], padded[quote + 2]
        single = np.isin(one, list(b"stmd"))
        double = (((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l")))
        double &= ~row_start[quote + 2]
        start[quote[single | double] + 1] = False
        start[quote[single] + 2] = start[quote[double] + 3] = True
    return np.flatnonzero(start[:len(data)])


class Numbering:
    """Numbers for 64-bit hashes, counted up in the order in which they are first met."""

    def __init__(self) -> None:
        self.hashes, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int32)

    def number(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each hash, and for each new one a place where it stands."""
        which, distinct = pd.factorize(hashes)
        place = np.searchsorted(self.hashes, distinct)
        known = np.zeros(len(distinct), bool)
        inside = place < len(self.hashes)
        known[inside] = self.hashes[place[inside]] == distinct[inside]
        numbers = np.zeros(len(distinct), np.int32)
        numbers[known] = self.numbers[place[known]]
        new = np.flatnonzero(~known)
        numbers[new] = len(self.hashes) + np.arange(len(new))
        some = np.zeros(len(distinct), np.int64)
        some[which] = np.arange(len(which))
        order = new[np.argsort(distinct[new])]
        self.numbers = np.insert(self.numbers, place[order], numbers[order])
        self.hashes = np.insert(self.hashes, place[order], distinct[order])
        return numbers[which], some[new]


class PretokenPool:
    """Token ids of the distinct pre-tokens met so far.

    ``encode_words`` turns a list of pre-tokens into their tokens, in one array, and the places
    where each one's tokens begin.  ``added`` are strings that stand for one token in any text.
    """

    def __init__(self, encode_words: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
                 added: dict[str, int] | None = None):
        self.encode_words, self.added = encode_words, added or {}
        self.find_added = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.forget()

    def forget(self) -> None:
        self.words = Numbering()
        self.pool = np.array([*self.added.values()], np.int32)
        self.first = np.arange(len(self.added) + 1)

    def _number(self, data: np.ndarray, offsets: np.ndarray, new: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Number of each pre-token, and where each row's begin; unknown ones are appended to ``new``."""
        starts = pretoken_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        numbers, some = self.words.number(hash_spans(data, starts, ends))
        text = data.tobytes()
        new += [text[a:b] for a, b in zip(starts[some].tolist(), ends[some].tolist(), strict=True)]
        return numbers + len(self.added), np.searchsorted(starts, offsets)

    def _parts(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray | None, np.ndarray | None]:
        """Texts cut at added tokens; the parts of each text, and the number of the added token after each part."""
        found = np.zeros(len(texts), bool)
        for token in self.added:
            found |= pc.fill_null(pc.match_substring(texts, token), False).to_numpy(zero_copy_only=False)
        if not found.any():
            return texts, None, None
        numbers = {token: i for i, token in enumerate(self.added)}
        parts, counts, follows = [], [], []
        for text, cut in zip(texts.to_pylist(), found.tolist(), strict=True):
            pieces = self.find_added.split(text) if cut else [text]
            parts += pieces[::2]
            follows += [*map(numbers.get, pieces[1::2]), -1]
            counts.append(len(pieces[::2]))
        return pa.array(parts, pa.large_string()), np.array(counts), np.array(follows)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text; a null text has none."""
        if len(self.first) > REMEMBER:
            self.forget()
        parts, counts, follows = self._parts(texts)
        new: list[bytes] = []
        blocks = [(first, *self._number(data, offsets, new)) for first, data, offsets in text_blocks(parts)]
        if new:
            tokens, first = self.encode_words(new)
            self.first = np.concatenate([self.first, first[1:] + len(self.pool)])
            self.pool = np.concatenate([self.pool, tokens])

        ids, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for first, codes, bounds in blocks:
            if follows is not None:
                after = follows[first:first + len(bounds) - 1]
                codes = np.insert(codes, bounds[1:][after >= 0], after[after >= 0])
                bounds = bounds + np.concatenate([[0], np.cumsum(after >= 0)])
            at = self.first[codes]
            lengths = self.first[codes + 1] - at
            ends = np.concatenate([[0], np.cumsum(lengths)])
            ids.append(self.pool[np.arange(ends[-1]) + np.repeat(at - ends[:-1], lengths)])
            sizes.append(np.diff(ends[bounds]))
        ends = np.cumsum(np.concatenate(sizes))
        if counts is not None:
            ends = ends[np.concatenate([[0], np.cumsum(counts)])]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))

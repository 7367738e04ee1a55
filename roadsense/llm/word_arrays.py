"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Texts arrive as an Arrow column.  They are cut into blocks of about BLOCK_BYTES
(a longer text is a block of its own), so the temporary arrays stay small
whatever the batch holds.  Word and window hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Everything in ASCII but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Two tables, for two independent hashes.
_BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, (2, 256), dtype=np.uint64)
_powers = [np.ones(0, np.uint64), np.ones(0, np.uint64)]


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets) for blocks of rows; a null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, at, data = texts.buffers()
    offsets = np.frombuffer(at, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and where each row's words begin among them.

    ``breaks`` marks the bytes that separate words; a row's end does so too.
    """
    inside = ~breaks[data]
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begin[edges] = inside[edges]
    end[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begin)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False,
               table: int = 0) -> np.ndarray:
    """A hash of the bytes of each span; with ``lower``, A-Z count as a-z."""
    if len(_powers[0]) <= len(data):
        n = max(len(data) + 1, BLOCK_BYTES + 1)
        for i, base in enumerate((BASE, BASE_INVERSE)):
            powers = np.full(n, base, np.uint64)
            powers[0] = 1
            _powers[i] = np.multiply.accumulate(powers)
    values = _BYTE_VALUES[table][LOWER] if lower else _BYTE_VALUES[table]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _powers[0][:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers[1][starts])


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive word hashes, row ends ignored."""
    n = max(len(words) - size + 1, 0)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(BASE) + words[i:i + n]
    return mix(total)


def find_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all lines, and where each row's lines begin among them; an empty row is one line."""
    rows, breaks = np.arange(len(offsets) - 1), np.flatnonzero(data == 10)
    row = np.concatenate([rows, np.searchsorted(offsets, breaks, "right") - 1])
    starts, ends = np.concatenate([offsets[:-1], breaks + 1]), np.concatenate([offsets[1:], breaks])
    return starts[np.lexsort((starts, row))], ends[np.lexsort((ends, row))], np.searchsorted(np.sort(row), [*rows, len(rows)])

"""Words of many texts at once, as flat numpy arrays, for use inside Spark tasks.

A word is a maximal run of bytes other than space and ``\\x09``-``\\x0D``.
Texts arrive as Arrow string columns, whose buffers already hold all bytes of
a batch one after the other, so no Python object is made per word or text.
Every word gets a 64-bit hash; windows of words are hashed from those.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at a time (one longer text is taken alone).
CHUNK_BYTES = 1 << 20

_random = np.random.default_rng(20240607)
BYTE_VALUES = _random.integers(0, 1 << 64, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C13)  # odd, and 3 modulo 4
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Every ASCII byte that is neither a digit nor a lower-case letter.
PUNCTUATION = np.arange(256) < 0x80
PUNCTUATION[[*range(0x30, 0x3A), *range(0x61, 0x7B)]] = False


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    table = np.full(n, base, dtype=np.uint64)
    table[:1] = 1
    return np.multiply.accumulate(table, out=table)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


@dataclass
class Words:
    """Words of a run of texts: byte range, text number and hash of each."""

    data: np.ndarray  # bytes of all texts
    offsets: np.ndarray  # where each text starts; one more at the end
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray  # number of the text that holds the word, ascending
    hashes: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.offsets) - 1

    def counts(self) -> np.ndarray:
        """Words in each text."""
        return np.bincount(self.text, minlength=self.texts)

    def first(self) -> np.ndarray:
        """Number of the first word of each text; one more entry at the end."""
        return np.concatenate(([0], np.cumsum(self.counts())))

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``n`` words of one text."""
        m = len(self.hashes) - n + 1
        if m <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        value = np.zeros(m, dtype=np.uint64)
        for k in range(n):
            value *= _STEP
            value += self.hashes[k : k + m]
        at = np.flatnonzero(self.text[:m] == self.text[n - 1 :])
        return at, mix(value[at])


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its values; a null is an empty text. Copies no text."""
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    at = np.frombuffer(offsets, dtype=width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False, gaps: np.ndarray = SPACE) -> Words:
    """Find and hash the words of texts that lie one after the other in ``data``; ``gaps`` marks bytes between words."""
    if lower:
        data = LOWER[data]
    inside = ~gaps[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    stops = inside  # reused: true where a word's last byte is
    follows = np.ones(len(data), dtype=bool)
    follows[:-1] = begins[1:] | ~inside[1:]
    follows[offsets[1:][offsets[1:] > 0] - 1] = True
    ends = np.flatnonzero(stops & follows) + 1
    text = np.searchsorted(offsets, starts, side="right") - 1
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * _powers(_BASE, len(data)), out=total[1:])
    value = (total[ends] - total[starts]) * _powers(_BASE_INVERSE, len(data) + 1)[starts]
    return Words(data, offsets, starts, ends, text, mix(value + (ends - starts).astype(np.uint64)))


def text_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A string column in chunks of bounded size: the row each starts at, its bytes and its offsets."""
    data, offsets = text_buffers(column)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1)
        stop = min(stop, len(column))
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def word_chunks(column: pa.Array, lower: bool = False, gaps: np.ndarray = SPACE) -> Iterator[tuple[int, Words]]:
    """Words of a string column in chunks of bounded size, each with the row it starts at."""
    for row, data, offsets in text_chunks(column):
        yield row, split_words(data, offsets, lower, gaps)

"""Words of whole texts as 64-bit hashes, computed with NumPy over Arrow columns.

A word is a maximal run of word bytes.  Both word rules used here treat all
bytes of a non-ASCII character alike, so splitting UTF-8 bytes gives the same
words as splitting characters.  Letters A-Z count as a-z.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Functions that run in tasks travel with them; executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Text bytes handled at once: working arrays take about a hundred times as much.
CHUNK_BYTES = 1 << 20

BYTE = np.arange(256)
FOLDED = np.where((BYTE >= 65) & (BYTE <= 90), BYTE + 32, BYTE).astype(np.uint8)
NOT_BLANK = ~((BYTE == 32) | ((BYTE >= 9) & (BYTE <= 13)))
ALPHANUMERIC = (BYTE >= 128) | ((BYTE >= 48) & (BYTE <= 57)) | np.isin(FOLDED, np.arange(97, 123))

STEP = np.uint64(0x9E3779B97F4A7C17)
STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C17, -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# One random odd number for each byte.
BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * STEP) | np.uint64(1)


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Slices of a text column with about ``size`` bytes of text each, at least one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    row = 0
    while row < len(ends):
        done = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield texts.slice(row, stop - row)
        row = stop


def lists(rows: np.ndarray, values: pa.Array, count: int) -> pa.Array:
    """One list for each of ``count`` rows; ``rows`` is ascending and names the row of each value."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(count + 1)), pa.int32()), values)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offset of each text, plus the end; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and the number of the first word of each text, plus the end."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = word_bytes[data]
    after_word = np.empty_like(inside)
    after_word[0] = False
    after_word[1:] = inside[:-1]
    after_word[offsets[:-1][offsets[:-1] < len(data)]] = False
    starts = np.flatnonzero(inside & ~after_word)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    codes = np.where(word_bytes, BYTE_CODES[FOLDED], np.uint64(0))[data]
    powers = np.full(len(data), STEP, np.uint64)
    powers[0] = 1
    inverse = np.full(len(data), STEP_INVERSE, np.uint64)
    inverse[0] = 1
    sums = np.add.reduceat(codes * np.multiply.accumulate(powers), starts)
    return mixed(sums * np.multiply.accumulate(inverse)[starts]), bounds


def word_strings(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Every word in order, A-Z lower-cased, and the text that each comes from."""
    inside = np.append(word_bytes[data], False)
    begins = inside.copy()
    begins[1:] = inside[1:] & ~inside[:-1]
    begins[offsets[:-1]] = inside[offsets[:-1]]  # words don't run on from one text into the next
    starts = np.flatnonzero(begins)
    kept = np.flatnonzero(inside)
    ends = np.append(np.searchsorted(kept, starts), len(kept)).astype(np.int64)
    found = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(FOLDED[data[kept]]))
    return found, np.searchsorted(offsets, starts, side="right") - 1


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words, whatever text they are in."""
    count = max(0, len(words) - size + 1)
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total = total * STEP + words[k:k + count]
    return mixed(total)

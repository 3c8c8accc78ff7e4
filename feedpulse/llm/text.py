"""Vectorised views of text columns: words, word hashes, shingles and hashed subwords.

Everything works on the UTF-8 bytes of an Arrow string column with numpy, so a
task handles whole texts of any length at a few nanoseconds a byte. ASCII
letters are lower-cased, and a word is a run of bytes other than the six ASCII
white-space characters. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; a longer text is one block of its own.
BLOCK_BYTES = 1 << 18

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_CODES = np.random.Generator(np.random.PCG64(2025)).integers(0, 2**63, (8, 256), dtype=np.uint64)
_RADIX = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        out = np.full(size, base, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return powers(_RADIX), powers(pow(_RADIX, -1, 2**64))


def blocks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into row ranges: ``(first, last, bytes, offsets of the rows)``."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset :][: len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), first + 2000, len(column))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the index of each row's first word."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_SPACE[data]
    starts = (inside[1:] > inside[:-1])[:-1]
    ends = (inside[1:] < inside[:-1])[1:]  # at a word's last byte
    inner = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    cut = inner[(inside[inner + 1] > 0) & (inside[inner] > 0)]  # a row ends where the next one's word begins
    starts[cut] = True
    ends[cut - 1] = True
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, without regard to the case of ASCII letters."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _powers(max(BLOCK_BYTES, 1 << (len(data)).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[0][_LOWER[data]] * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_hashes(hashes: np.ndarray, n: int = 5) -> np.ndarray:
    """A hash of each run of ``n`` words, given the words' hashes."""
    windows = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for k in range(n):
        windows += hashes[k : k + len(windows)] * (_CODES[1][k] | np.uint64(1))
    return mix(windows)


def subword_profiles(
    data: np.ndarray, offsets: np.ndarray, buckets: int, sizes: tuple[int, ...] = (3, 4)
) -> np.ndarray:
    """Per row the share of each hashed subword among the row's subwords.

    ``buckets`` is a power of two up to 65,536. Subwords are runs of 3 and 4 bytes inside a word; the white space beside a
    word counts as its edge. Rows without any have zeros.
    """
    space = _SPACE[data]
    letters = np.where(space, np.uint8(32), _LOWER[data])
    tables = (_CODES[2 : 2 + max(sizes)] >> np.uint64(40)).astype(np.uint16) & np.uint16(buckets - 1)
    out = np.zeros((len(offsets) - 1, buckets), np.float32)
    for n in sizes:
        count = len(data) - n + 1
        if count <= 0:
            continue
        bucket = tables[0][letters[:count]]
        valid = np.ones(count, dtype=bool)
        for k in range(1, n):
            bucket ^= np.roll(tables[k], k)[letters[k : k + count]]
            if k < n - 1:
                valid &= ~space[k : k + count]
            over = offsets[1:-1] - k
            valid[over[(over >= 0) & (over < count)]] = False
        bucket *= valid
        for i in range(len(out)):
            out[i] += np.bincount(bucket[offsets[i] : offsets[i + 1]], minlength=buckets)
    out[:, 0] = 0  # where anything that isn't a subword went
    out /= np.maximum(out.sum(axis=1, keepdims=True), 1)
    return out

"""Words of many texts at once, as 64-bit hashes computed on whole Arrow buffers.

A Python loop over words would dominate every text operator.  Here a slice of
texts is one byte array: word borders come from a 256-entry byte table, and a
word's hash from differences of one running polynomial sum.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in slices of about this many bytes; a longer text is one slice.
SLICE_BYTES = 2 << 20

_BYTE_KEYS = np.random.default_rng(7919).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def byte_table(is_member) -> np.ndarray:
    """A boolean per byte value."""
    return np.array([bool(is_member(b)) for b in range(256)])


# Everything but space, tab, line breaks, vertical tab and form feed.
NOT_SPACE = byte_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
# ASCII letters and digits, and every character beyond ASCII.
ALPHANUMERIC = byte_table(lambda b: b >= 0x80 or chr(b).isalnum())


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES * 2)
        tables = []
        for base in (_BASE, _UNBASE):
            t = np.full(size, base, np.uint64)
            t[0] = 1
            tables.append(np.multiply.accumulate(t))
        _powers = tuple(tables)
    return _powers


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows as (first row, end row, UTF-8 bytes, row offsets into them); null reads as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[offsets[first]: offsets[end]], offsets[first: end + 1] - offsets[first]
        first = end


def word_spans(data: np.ndarray, offsets: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and for every row the index of its first word (one entry more than rows)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = members[data]
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    before[offsets[offsets < len(data)]] = False
    after = np.empty_like(inside)
    after[-1], after[:-1] = False, inside[1:]
    after[offsets[offsets > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash of every word; with ``fold_case`` ASCII capitals equal small letters."""
    keys = _BYTE_KEYS.copy()
    if fold_case:
        keys[65:91] = keys[97:123]
    powers, unpowers = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(keys[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * unpowers[starts] + (ends - starts).astype(np.uint64))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words (rows are not told apart)."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    n = len(words) - size + 1
    out = words[:n].copy()
    for k in range(1, size):
        out = out * _STEP + words[k: n + k]
    return mix(out)


def row_shingles(words: np.ndarray, row_words: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Each row's shingle hashes in text order; a row of fewer words is one shingle, one without words has none."""
    shingles = shingle_hashes(words, size)
    for a, b in zip(row_words[:-1].tolist(), row_words[1:].tolist()):
        if b - a >= size:
            yield shingles[a: b - size + 1]
        elif b > a:
            yield shingle_hashes(words[a:b], b - a) ^ np.uint64(b - a)
        else:
            yield words[:0]

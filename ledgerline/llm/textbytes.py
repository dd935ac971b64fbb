"""Vectorised text work on Arrow string columns: chunks, words and hashes.

Texts are handled as one contiguous UTF-8 byte array per chunk, so a word or a
window is a pair of offsets and no Python object is made for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20  # text handled at once; a longer text forms a chunk of its own

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WHITE = bytes([0x20, *range(0x09, 0x0E)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

NOT_WHITE = np.ones(256, dtype=bool)
NOT_WHITE[list(_WHITE)] = False

ALPHANUMERIC = np.zeros(256, dtype=bool)  # after lower-casing; every non-ASCII character counts as a letter
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * MULTIPLIER)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the n + 1 offsets of its values; NULL is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(offsets) or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``CHUNK_BYTES`` of ``column`` at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


def words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of bytes for which ``letters`` holds, never across texts: (text number, start, end)."""
    inside = letters[data]
    edges = offsets[1:-1]
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    before[edges[edges < len(data)]] = False
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    after[edges[edges > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return np.searchsorted(offsets, starts, side="right") - 1, starts, ends


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; ranges are in order and do not overlap."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(firsts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), MULTIPLIER))
    codes = _BYTE_CODES[data[place + np.repeat(starts, lengths)]] * powers[place]
    return mix(np.add.reduceat(codes, firsts) + lengths.astype(np.uint64))


def longer_hashes(hashes: np.ndarray, size: int, length: int) -> np.ndarray:
    """From the hashes of all windows of ``size`` bytes those of all windows of ``length`` bytes.

    Each step pairs a window's hash with that of the window where it ends, so lengths double.
    """
    while size < length:
        step = min(size, length - size)
        hashes = hashes[:-step] * MULTIPLIER + hashes[step:] if len(hashes) > step else hashes[:0]
        hashes ^= hashes >> np.uint64(29)
        size += step
    return hashes


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of every window of ``length`` bytes."""
    return longer_hashes(_BYTE_CODES[data], 1, length)


def shingles(text_no: np.ndarray, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word ``width``-grams of each text as (text number, hash), sorted.

    A text of fewer words, but not none, has its whole word sequence as its one shingle.
    """
    n = len(hashes)
    if not n:
        return text_no[:0], hashes
    joined = hashes.copy()
    whole = np.ones(n, dtype=bool)
    first = np.ones(n, dtype=bool)
    first[1:] = text_no[1:] != text_no[:-1]
    for k in range(1, width):
        follows = np.zeros(n, dtype=bool)
        follows[: n - k] = text_no[k:] == text_no[: n - k]
        nxt = np.zeros(n, dtype=np.uint64)
        nxt[: n - k] = hashes[k:]
        joined = np.where(follows, mix(joined * MULTIPLIER + nxt), joined)
        whole &= follows
    short = first & ~whole
    keep = whole | short
    return distinct_pairs(text_no[keep], joined[keep])


def distinct_pairs(group: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct (group, value) pairs."""
    order = np.lexsort((value, group))
    group, value = group[order], value[order]
    new = np.ones(len(group), dtype=bool)
    new[1:] = (group[1:] != group[:-1]) | (value[1:] != value[:-1])
    return group[new], value[new]

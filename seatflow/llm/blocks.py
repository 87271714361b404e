"""Texts as byte arrays: Arrow string columns cut into blocks for numpy work."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that one block holds, unless a single text is longer.
BLOCK_BYTES = 2 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column and the offsets of its rows;
    a null counts as an empty text."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), ends


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of rows that hold about ``limit`` bytes: yields
    (first row, end row, bytes, offsets within these bytes)."""
    if not len(column):
        return
    data, ends = string_bytes(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        yield row, end, data[ends[row]:ends[end]], ends[row:end + 1] - ends[row]
        row = end


_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
GAP = np.zeros(256, bool)
GAP[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of the hash base and of its inverse, modulo 2 ** 64."""
    if len(_POWERS[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.cumprod(steps)
    return _POWERS[0][:n], _POWERS[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums and factors such that ``mix((sums[end] - sums[start]) *
    factors[start])`` is the 64-bit hash of the byte string data[start:end]."""
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    return sums, down


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte strings data[start:end]."""
    sums, down = prefix_hashes(data)
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_places(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words of a block, and the first word of every text
    (with the number of words as last entry). Texts never share a word."""
    gap = GAP[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = gap[:-1]
    edge[ends] = True
    starts = np.flatnonzero(edge[:-1] & ~gap)
    edge[:-1] = gap
    edge[ends] = True
    stops = np.flatnonzero(edge)
    stops = stops[np.searchsorted(stops, starts, "right")] if len(starts) else starts
    return starts, stops, np.searchsorted(starts, ends)


def shingle_hashes(data: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, ignoring the case of A-Z, and the
    first of every text (with their number as last entry). A text with fewer
    words has one hash, of all its words."""
    starts, stops, first = word_places(data, ends)
    n_words = np.diff(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    words = range_hashes(LOWER[data], starts, stops)
    words = np.concatenate([words, np.zeros(size - 1, np.uint64)])
    total, factor = np.zeros(len(starts), np.uint64), 1
    short = np.repeat(np.minimum(n_words, size), n_words)  # words that a run has in this text
    for j in range(size):
        factor = factor * 0xD6E8FEB86659FD93 % (1 << 64)
        total += np.where(j < short, words[j:len(starts) + j], np.uint64(j + 1)) * np.uint64(factor)
    last = np.repeat(first[:-1] + np.maximum(n_words - size + 1, np.minimum(n_words, 1)), n_words)
    keep = np.arange(len(starts)) < last
    counts = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
    return mix(total[keep]), np.concatenate([[0], np.cumsum(counts)])

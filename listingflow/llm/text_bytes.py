"""Whole columns of text as flat byte arrays, for vectorised work inside a task.

Functions here take Arrow columns and return numpy arrays over all rows at once, so that no
per-character or per-word Python runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Odd multipliers of the polynomial and mixing hashes.
_STEP = 0x9E3779B97F4A7C15
_MIX = 0xD6E8FEB86659FD93


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows end to end, and the row bounds (one more than rows). Null is empty."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    column = column.cast(pa.large_binary())
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def small_pieces(batches: Iterator[pa.RecordBatch], text: int, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``max_bytes`` of text column ``text``, or of one longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(text_sizes(batch.column(text)))
        first = 0
        while first < batch.num_rows:
            before = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, before + max_bytes, "right")))
            yield batch.slice(first, last - first)
            first = last


def text_sizes(column: pa.Array) -> np.ndarray:
    """Bytes in each row; null has none."""
    return np.diff(text_bytes(column)[1])


def mixed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values spread evenly over their range, equal values alike."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(_MIX)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(_STEP)
    return values ^ (values >> np.uint64(32))


def byte_codes() -> np.ndarray:
    """A random-looking 64-bit code for each byte value."""
    return mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))


def gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each position on; ``length`` is a power of two."""
    hashes, step, done = byte_codes()[data], _STEP, 1
    while done < length:
        if len(hashes) <= done:
            return hashes[:0]
        hashes = hashes[:-done] * np.uint64(step) + hashes[done:]
        step = step * step % 2**64 | 1
        done *= 2
    return mixed(hashes)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of bytes other than space, tab and line breaks (9 to 13)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]

"""Suffix arrays of many short texts at once: sorting by prefix doubling, and common prefixes.

The texts of one shard lie end to end, each followed by a 0, with every byte raised by one. A
suffix ends where its own text ends. Suffixes that are equal to their ends are ordered by position.
"""

from __future__ import annotations

import numpy as np

#: Bits for a position; a shard holds fewer symbols than 2 to this power.
POSITION_BITS = 21
MAX_SYMBOLS = 1 << POSITION_BITS
#: Symbols (of 9 bits) that the first sort compares.
FIRST_DEPTH = 4


def joined(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of the texts with a 0 behind each, and the first and last (its 0) position of each text."""
    sizes = np.diff(bounds)
    starts = bounds[:-1] + np.arange(len(sizes))
    ends = starts + sizes
    symbols = np.zeros(len(data) + len(sizes), np.uint16)
    keep = np.ones(len(symbols), bool)
    keep[ends] = False
    symbols[keep] = data.astype(np.uint16) + 1
    return symbols, starts, ends


def suffix_array(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Positions in the order of their suffixes, by Larsson and Sadakane's refinement.

    Suffixes are sorted by their first symbols. Each round sorts only the groups that are still
    equal, by the rank of the suffix that begins where the compared part ends, which doubles the
    depth. A group whose compared part holds the end of its texts is final.
    """
    n = len(symbols)
    if n >= MAX_SYMBOLS:
        raise ValueError(f"a shard of {n} symbols; at most {MAX_SYMBOLS - 1} can be sorted at once")
    bits, low = np.uint64(POSITION_BITS), np.uint64(MAX_SYMBOLS - 1)
    end = np.repeat(ends, ends - starts + 1)
    padded = np.concatenate([symbols, np.zeros(FIRST_DEPTH, symbols.dtype)]).astype(np.uint64)
    here = np.arange(n, dtype=np.int64)
    keys = np.zeros(n, np.uint64)
    for k in range(FIRST_DEPTH):  # behind a text's end, nothing counts
        keys = (keys << np.uint64(9)) | np.where(here + k < end, padded[k:n + k], np.uint64(0))
    order = np.sort((keys << bits) | here.astype(np.uint64))
    result = (order & low).astype(np.int64)
    rank = np.zeros(n, np.int64)
    slots, groups, depth = here, order >> bits, FIRST_DEPTH
    while True:
        positions = result[slots]
        new = np.concatenate([[True], groups[1:] != groups[:-1]])
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(slots)))
        rank[positions] = np.repeat(slots[first], size)
        open_ = np.repeat(size > 1, size) & (positions + depth <= end[positions])
        slots, positions = slots[open_], positions[open_]
        if not len(slots):
            return result
        groups = (rank[positions].astype(np.uint64) << bits) | rank[positions + depth].astype(np.uint64)
        order = np.sort((groups << bits) | positions.astype(np.uint64))
        result[slots] = (order & low).astype(np.int64)
        groups = order >> bits
        depth *= 2


def common_prefixes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, order: np.ndarray,
                    steps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kasai's common prefixes for the first ``steps`` positions of each text.

    Returns positions, the suffix just before each in ``order``, and the length of their common
    prefix. From one position to the next the length falls by one at most, so each comparison goes
    on where the last one stopped. All texts advance together.
    """
    before = np.empty(len(order), np.int64)
    before[order[1:]] = order[:-1]
    before[order[0]] = -1
    padded = np.concatenate([symbols, np.zeros(8, symbols.dtype)]).astype(np.uint64)
    packed = np.zeros(len(symbols) + 1, np.uint64)
    for k in range(7):
        packed = (packed << np.uint64(9)) | padded[k:len(packed) + k]
    limits = np.uint64(1) << np.arange(0, 63, 9, dtype=np.uint64)
    by_steps = np.argsort(-steps, kind="stable")
    starts, ends, steps = starts[by_steps], ends[by_steps], steps[by_steps]
    length = np.zeros(len(starts), np.int64)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for step in range(int(steps[0]) if len(steps) else 0):
        live = int(np.searchsorted(-steps, -step, "left"))
        here, end = starts[:live] + step, ends[:live]
        there = before[here]
        length = np.maximum(length[:live] - 1, 0)
        length[there < 0] = 0
        going = np.flatnonzero(there >= 0)
        while len(going):
            a, b = here[going] + length[going], there[going] + length[going]
            differ = packed[a] ^ packed[b]
            same = 7 - np.searchsorted(limits, differ, "right")
            length[going] = np.minimum(length[going] + same, end[going] - here[going])
            going = going[(same == 7) & (here[going] + length[going] < end[going])]
        found.append((here, there, length.copy()))
    if not found:
        none = np.zeros(0, np.int64)
        return none, none, none
    return tuple(np.concatenate(x) for x in zip(*found))

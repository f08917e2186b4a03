"""DartMinHash signatures of weighted sets, and the word shingles of texts they are used on.

Each element throws darts at its own strip of the plane, as wide as its weight. Darts arrive in order
of their rank (height) and each hits one coordinate of the signature. The lowest dart that falls
inside the weight is kept for each coordinate. Darts depend on the element alone, so two sets agree
in a coordinate with the probability of their weighted Jaccard similarity. Only darts below a rank
that fills all coordinates are thrown, so the work does not grow with weight x coordinates.
"""

from __future__ import annotations

import numpy as np

from listingflow.llm.text_bytes import mixed, word_bounds

#: Bits of an element's hash; the rest of a 64-bit key holds the row in a batch.
ELEMENT_BITS = 44
MAX_ROWS = 1 << (64 - ELEMENT_BITS)


def shingle_weights(data: np.ndarray, bounds: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``words``-word shingles of each row and how often each occurs in it.

    Returns sorted keys (row in the high bits, hash below) and counts. A row with fewer words has one
    shingle of all its words; a row without words has none.
    """
    begin, end = word_bounds(data)
    # Rows may touch: a word that reaches over a bound is cut there.
    inner = np.unique(bounds[(bounds > 0) & (bounds < len(data))])
    at = np.searchsorted(begin, inner, "left") - 1
    cut = inner[(at >= 0) & (end[np.maximum(at, 0)] > inner)]
    begin, end = np.sort(np.append(begin, cut)), np.sort(np.append(end, cut))
    codes = _word_hashes(data, begin, end)
    first = np.searchsorted(begin, bounds)
    sizes = np.diff(first)
    row = np.repeat(np.arange(len(sizes)), sizes)
    left = first[1:][row] - np.arange(len(row))  # words from here to the end of the row
    shingle = np.zeros(len(codes), np.uint64)
    padded = np.append(codes, np.zeros(words, np.uint64))
    for k in range(words):
        shingle = np.where(left > k, mixed(shingle ^ padded[k:k + len(codes)]), shingle)
    starts = (left >= words) | ((sizes[row] < words) & (left == sizes[row]))
    keys = (row[starts].astype(np.uint64) << np.uint64(ELEMENT_BITS)) | (shingle[starts] >> np.uint64(64 - ELEMENT_BITS))
    return np.unique(keys, return_counts=True)


def _word_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each word, from its bytes in blocks of eight."""
    padded = np.append(data, np.zeros(8, np.uint8))
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8)
    codes, size = mixed((end - begin).astype(np.uint64)), end - begin
    for at in range(0, int(size.max(initial=0)), 8):
        live = np.flatnonzero(size > at)
        block = eight[begin[live] + at].copy().view("<u8")[:, 0]
        short = np.minimum(size[live] - at, 8).astype(np.uint64)
        block &= np.uint64(2**64 - 1) >> (np.uint64(64) - short * np.uint64(8))
        codes[live] = mixed(codes[live] ^ block)
    return codes


def signatures(keys: np.ndarray, weights: np.ndarray, rows: int, size: int) -> np.ndarray:
    """A signature of ``size`` ranks for each row; rows without elements have infinite ranks."""
    found = np.full((rows, size), np.inf)
    row = (keys >> np.uint64(ELEMENT_BITS)).astype(np.int64)
    element = mixed(keys & np.uint64((1 << ELEMENT_BITS) - 1))
    total = np.bincount(row, weights, minlength=rows)
    limit = size * (np.log(size) + 3) / np.maximum(total, 1)
    live = np.flatnonzero(total > 0)
    while len(live):
        wanted = np.zeros(rows, bool)
        wanted[live] = True
        pick = wanted[row]
        _throw(found, row[pick], element[pick], weights[pick], limit)
        live = live[np.isinf(found[live]).any(1)]  # rarely, a coordinate is still free
        limit[live] *= 2
    return found.astype(np.float32)


def _throw(found: np.ndarray, row: np.ndarray, element: np.ndarray, weight: np.ndarray, limit: np.ndarray) -> None:
    """Lower ``found`` to the darts below ``limit`` that fall inside the elements' weights."""
    size, flat = np.uint64(found.shape[1]), found.reshape(-1)
    low, high = 0, 1
    while len(row):  # strips [0, 1), [1, 2), [2, 4), ... as far as the weights reach
        who, at, rank, n = np.arange(len(row)), mixed(element + np.uint64(high)), np.zeros(len(row)), 0
        while len(who):
            n += 1
            at = mixed(at + np.uint64(n))
            rank = rank - np.log(((at >> np.uint64(11)).astype(np.float64) + 1) / 2**53) / (high - low)
            below = rank < limit[row[who]]
            who, at, rank = who[below], at[below], rank[below]
            spot = mixed(at ^ np.uint64(0x5851F42D4C957F2D))
            inside = low + (spot >> np.uint64(32)).astype(np.float64) / 2**32 * (high - low) < weight[who]
            slot = row[who[inside]] * int(size) + ((spot[inside] & np.uint64(0xFFFFFFFF)) % size).astype(np.int64)
            np.minimum.at(flat, slot, rank[inside])
        low, high = high, high * 2
        more = weight > low
        row, element, weight = row[more], element[more], weight[more]

"""Periodic runs of words: stretches in which the same few words come again and again.

A run has a period q: words q apart are identical, and no neighbouring word goes on like that. It is
the same as a maximal pair, two equal passages that start q words apart, differ in the word before
them and differ in the word behind them. So nothing has to be extended:

1. The suffixes of each text's words are sorted, and the common prefixes of neighbours computed.
2. The intervals of suffixes that share a prefix form a tree. From the bottom up, each interval
   lists the places of its passage in order, each with its class, the word to the left. Places that
   meet in an interval share just its prefix; if their classes differ, they are a maximal pair.
3. A pair whose distance is short against its prefix is a run. Between the starts of a run's pair
   the passage cannot start again, or the run would have a smaller period. So a place is
   compared only with the next ones on both sides, and the smaller list always joins the larger: n words
   take n log n steps, however often they repeat.

Intervals in which all classes are equal, or all distances too long, are passed over at once.

Defined results: a text that is null or has no word has no runs and collapses to an empty text.
Repeated rows have equal results. An empty table gives an empty result. Rows keep their other columns; a
column named like a result is replaced. A worker holds one text's words at a time, at about 150 bytes each.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from listingflow.llm.mapped_rows import with_results
from listingflow.llm.text_bytes import small_pieces, text_bytes, word_bounds

#: The least words in a run, and how often its period must fit.
MIN_LENGTH, MIN_EXPONENT = 6, 4
#: Bytes of text that are searched at once.
PIECE_BYTES = 2_000_000
#: Places that are put into a longer list one by one; more are merged by sorting.
FEW = 10
RESULTS = {"runs": "array<struct<start: long, length: long, period: long>>", "collapsed": "string"}


def find_runs(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH,
              min_exponent: int = MIN_EXPONENT) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed`` in place of the text.

    ``runs`` lists start (a word's number, from 0), length and smallest period of each run, by start
    and period. ``collapsed`` has one space between words and only the first period of each run.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_pieces(batches, 1, PIECE_BYTES):
            words = _Words(batch.column(1))
            start, length, period = words.runs(min_length, min_exponent)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), words.listed(start, length, period), words.without(start + period, start + length)],
                ["row", *RESULTS])

    return with_results(docs, [docs[text]], run, RESULTS, without=text)


class _Words:
    """The words of several texts as numbers, with a 0 behind each text."""

    def __init__(self, texts: pa.Array) -> None:
        data, bounds = text_bytes(texts)
        self.data = np.insert(data, bounds[1:], 10)  # a line break behind each text keeps their words apart
        self.bounds = bounds + np.arange(len(bounds))
        self.begin, self.end = word_bounds(self.data)
        first = np.searchsorted(self.begin, self.bounds)
        self.row = np.repeat(np.arange(len(texts)), np.diff(first))
        self.starts = first[:-1] + np.arange(len(texts))  # of each text, in ``codes``
        self.codes = np.zeros(len(self.begin) + len(texts), np.int64)
        self.codes[np.arange(len(self.begin)) + self.row] = self._numbers()

    def _numbers(self) -> np.ndarray:
        """A number from 1 on for each word, the same for equal words."""
        bounds = np.append(0, np.cumsum(self.end - self.begin))
        inside = (self.data != 32) & ((self.data < 9) | (self.data > 13))
        words = pa.Array.from_buffers(pa.large_binary(), len(self.begin), [
            None, pa.py_buffer(bounds), pa.py_buffer(self.data[inside])])
        return words.dictionary_encode().indices.to_numpy().astype(np.int64) + 1

    def runs(self, min_length: int, min_exponent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start (in ``codes``), length and period of all runs, by start and period."""
        text = np.repeat(np.arange(len(self.starts)), np.diff(np.append(self.starts, len(self.codes))))
        order = sorted_suffixes(self.codes, text)
        shared = common_prefixes(self.codes, order)
        left = np.append(0, self.codes[:-1])
        periods = np.arange(1, min_length + 1)
        least = int(np.maximum(min_length - periods, (min_exponent - 1) * periods).min())
        found: dict[tuple[int, int], int] = {}
        for places, depths in _intervals(order, shared, left, least, min_exponent):
            _maximal_pairs(places, depths, left, min_length, min_exponent, found)
        rows = np.array([(start, length, period) for (start, length), period in found.items()], np.int64).reshape(-1, 3)
        return tuple(rows[np.lexsort((rows[:, 2], rows[:, 0]))].T)

    def listed(self, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> pa.Array:
        """The runs of each text, with starts counted from its first word."""
        row = np.searchsorted(self.starts, start, "right") - 1
        runs = pa.StructArray.from_arrays(
            [pa.array(x) for x in (start - self.starts[row], length, period)], ["start", "length", "period"])
        return pa.ListArray.from_arrays(np.searchsorted(row, np.arange(len(self.starts) + 1)).astype(np.int32), runs)

    def without(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """The texts without the words in any range from ``first`` to before ``last``, one space between words."""
        edges = np.zeros(len(self.codes) + 1, np.int64)
        np.add.at(edges, first, 1)
        np.add.at(edges, last, -1)
        kept = np.flatnonzero(np.cumsum(edges)[np.arange(len(self.row)) + self.row] == 0)
        row, stop, data = self.row[kept], self.end[kept].copy(), self.data.copy()
        followed = np.flatnonzero(row[:-1] == row[1:])
        data[stop[followed]] = 32
        stop[followed] += 1
        change = np.zeros(len(data) + 1, np.int8)
        change[self.begin[kept]] += 1
        change[stop] -= 1
        inside = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
        bounds = np.append(0, np.cumsum(inside))[self.bounds]
        return pa.Array.from_buffers(pa.string(), len(self.starts), [
            None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data[inside])])


def sorted_suffixes(codes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Positions in the order of their suffixes, text by text, by prefix doubling.

    Each text ends with its only 0, so no comparison goes on into the next text.
    """
    n = len(codes)
    rank = np.zeros(n, np.int64)
    keys = text * (codes.max(initial=0) + 1) + codes
    result = positions = np.argsort(keys)
    slots, groups, depth = np.arange(n), keys[positions], 1
    while len(slots):
        first = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
        size = np.diff(np.append(first, len(slots)))
        rank[positions] = np.repeat(slots[first], size)
        equal = np.repeat(size > 1, size)
        slots, positions = slots[equal], positions[equal]
        groups = rank[positions] * n + rank[positions + depth]
        order = np.argsort(groups)
        positions, groups = positions[order], groups[order]
        result[slots] = positions
        depth *= 2
    return result


def common_prefixes(codes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many words each suffix in ``order`` shares with the one before it.

    Where both follow the same word, the number is one less than that of the position before. Only
    the others are compared, which takes n log n steps in all.
    """
    if not len(order):
        return order
    before = np.empty(len(order), np.int64)
    before[order[1:]], before[order[0]] = order[:-1], 0
    left = np.append(0, codes[:-1])
    at = np.arange(len(order))
    new = (left != left[before]) | (codes == 0) | (left == 0)
    shared, live, step = np.zeros(len(order), np.int64), np.flatnonzero(new & (codes > 0)), 1
    padded = np.append(codes, np.zeros(256, np.int64))
    while len(live):
        ahead = np.lib.stride_tricks.sliding_window_view(padded, step)
        same = ahead[live + shared[live]] == ahead[before[live] + shared[live]]
        agreed = np.where(same.all(1), step, same.argmin(1))
        shared[live] += agreed
        live = live[agreed == step]
        step = max(1, min(2 * step, 256, 1_000_000 // max(len(live), 1)))
    compared = np.maximum.accumulate(np.where(new, at, 0))
    return (shared[compared] - (at - compared))[order]


def _intervals(order: np.ndarray, shared: np.ndarray, left: np.ndarray, least: int,
               min_exponent: int) -> Iterator[tuple[list[int], list[int]]]:
    """Suffixes that share ``least`` words or more and may hold a run, with what each shares with the one before."""
    deep = shared >= least
    slots = np.flatnonzero(deep | np.append(deep[1:], False))
    if not len(slots):
        return
    places, depths = order[slots], np.where(deep[slots], shared[slots], 0)
    first = np.flatnonzero(depths == 0)
    block = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(slots))))
    classes = left[places]
    gaps = np.diff(places[np.lexsort((places, block))], prepend=0)
    gaps[first] = len(order)
    able = ((np.minimum.reduceat(classes, first) != np.maximum.reduceat(classes, first))
            & (np.minimum.reduceat(gaps, first) * (min_exponent - 1) <= np.maximum.reduceat(depths, first)))
    ends = np.append(first[1:], len(slots))
    for a, b in zip(first[able].tolist(), ends[able].tolist()):
        yield places[a:b].tolist(), depths[a:b].tolist()


def _maximal_pairs(places: list[int], depths: list[int], left: np.ndarray, min_length: int, min_exponent: int,
                   found: dict[tuple[int, int], int]) -> None:
    """Add the runs among ``places`` to ``found``: start and length, to the smallest period."""
    def merged(one: list[int], other: list[int], depth: int) -> list[int]:
        few, many = (one, other) if len(one) < len(other) else (other, one)
        for place in few:
            at = bisect_left(many, place)
            for near in many[max(at - 1, 0):at + 1]:
                start, period = min(near, place), abs(near - place)
                length = depth + period
                if length >= max(min_length, min_exponent * period) and left[near] != left[place]:
                    found[start, length] = min(period, found.get((start, length), period))
        if len(few) > FEW:
            return sorted(many + few)
        for place in few:
            insort(many, place)
        return many

    # Intervals that are still open, from the outermost on: what their suffixes share, and their places.
    open_: list[tuple[int, list[int]]] = []
    node = [places[0]]
    for place, depth in zip(places[1:] + [-1], depths[1:] + [0]):
        while open_ and open_[-1][0] >= depth:
            shared, earlier = open_.pop()
            node = merged(earlier, node, shared)
        open_.append((depth, node))
        node = [place]

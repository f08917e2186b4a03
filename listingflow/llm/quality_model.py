"""Text quality by a generalised additive model with pairwise interactions.

A text is measured by a few ratios. Each measure has a lookup table over its bins, and so has each of
a few pairs of measures; the score is the logistic function of the sum of their entries. The tables
are learned by boosting: round after round, every measure in turn gets a shallow tree fitted to what
is still unexplained, and the tree's steps are added to the measure's table at a small rate. Then
the pairs that explain most of the rest get theirs in the same way.

The model is fitted on at most ``SAMPLE_ROWS`` labelled rows, those with the smallest hashes of their
identifiers. Scoring adds table entries for whole batches at once.

Defined results: a null text counts as empty, and an empty text gets the score of its measures, which
are all 0. Labels that are null are not learned from. Without labels, or with one kind only, every
text scores the share of label 1 (0.5 without labels). An empty table gives an empty result. Rows keep
their columns; a column named like a result is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.llm.dart_minhash import ELEMENT_BITS, shingle_weights
from listingflow.llm.text_bytes import small_pieces, text_bytes

SAMPLE_ROWS = 20_000
BINS, PAIR_BINS = 32, 8
ROUNDS, PAIR_ROUNDS, PAIRS = 200, 60, 4
RATE = 0.1
#: Added to each leaf's weight, so that rare bins stay near 0.
SHRINKAGE = 2.0
PIECE_BYTES = 4_000_000

MEASURES = ("words", "word_length", "distinct_words", "distinct_pairs", "upper", "digits", "symbols",
            "punctuation", "exclamations", "bars", "lines")


def measure(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """``MEASURES`` of each text: the logarithm of its words, then ratios to its words or letters."""
    def inside(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(mask))[bounds])

    def distinct(words: int) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = shingle_weights(data, bounds, words)
        row = (keys >> np.uint64(ELEMENT_BITS)).astype(np.int64)
        return np.bincount(row, minlength=rows), np.bincount(row, counts, minlength=rows)

    rows = len(bounds) - 1
    byte = np.zeros(256, bool)

    def among(characters: bytes) -> np.ndarray:
        mask = byte.copy()
        mask[list(characters)] = True
        return inside(mask[data])

    solid = inside((data > 32) & ((data < 128) | (data >= 192)))  # characters other than white space
    single, words = distinct(1)
    double, pairs = distinct(2)
    capital = (data >= 65) & (data <= 90)
    capital[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    digits = inside((data >= 48) & (data <= 57))
    letters = np.maximum(solid, 1)
    some = np.maximum(words, 1)
    return np.stack([
        np.log1p(words), solid / some, single / some, double / np.maximum(pairs, 1), inside(capital) / letters,
        digits / letters, among(b"#*$%&<>@^~=_") / some, among(b".,;:?'\"()-") / some, among(b"!") / some,
        among(b"|") / some, among(b"\n") / some], 1)


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables of measures and of pairs of measures."""

    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def score(self, values: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of measures."""
        total = np.full(len(values), self.base)
        for k, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, values[:, k], "right")]
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[tuple(np.searchsorted(self.pair_edges[k], values[:, k], "right") for k in (i, j))]
        return 1 / (1 + np.exp(-total))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


def _tree(pull: np.ndarray, weight: np.ndarray, splits: int = 3) -> np.ndarray:
    """Steps over neighbouring bins: the best split, again and again, of gradient sums ``pull``."""
    def gain(a: int, b: int) -> float:
        return pull[a:b].sum() ** 2 / (weight[a:b].sum() + SHRINKAGE)

    cuts = [0, len(pull)]
    for _ in range(min(splits, len(pull) - 1)):
        options = [(gain(a, c) + gain(c, b) - gain(a, b), c) for a, b in zip(cuts, cuts[1:]) for c in range(a + 1, b)]
        best, cut = max(options, default=(0, 0))
        if best <= 1e-9:
            break
        cuts = sorted([*cuts, cut])
    leaves = [pull[a:b].sum() / (weight[a:b].sum() + SHRINKAGE) for a, b in zip(cuts, cuts[1:])]
    return np.repeat(leaves, np.diff(cuts))


def fit(values: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """A model of ``labels`` (0 or 1) by measures."""
    share = labels.mean() if len(labels) else 0.5
    if share in (0, 1) or not len(labels):
        return AdditiveModel(base=float(np.log((share + 1e-6) / (1 - share + 1e-6))))
    model = AdditiveModel(base=float(np.log(share / (1 - share))), edges=[_edges(v, BINS) for v in values.T])
    bins = [np.searchsorted(e, v, "right") for e, v in zip(model.edges, values.T)]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    total = np.full(len(labels), model.base)

    def rest() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(ROUNDS):
        for table, where in zip(model.tables, bins):
            steps = RATE * _tree(*(np.bincount(where, x, len(table)) for x in rest()))
            table += steps
            total += steps[where]

    model.pair_edges = [_edges(v, PAIR_BINS) for v in values.T]
    coarse = [np.searchsorted(e, v, "right") for e, v in zip(model.pair_edges, values.T)]

    def grid(pair: tuple[int, int]) -> tuple[np.ndarray, tuple[int, int]]:
        shape = tuple(len(model.pair_edges[k]) + 1 for k in pair)
        return coarse[pair[0]] * shape[1] + coarse[pair[1]], shape

    def explained(pair: tuple[int, int]) -> float:
        where, _ = grid(pair)
        pull, weight = (np.bincount(where, x) for x in rest())
        return float((pull ** 2 / (weight + SHRINKAGE)).sum())

    model.pairs = sorted(combinations(range(values.shape[1]), 2), key=explained, reverse=True)[:PAIRS]
    model.pair_tables = [np.zeros(grid(p)[1]) for p in model.pairs]
    for _ in range(PAIR_ROUNDS):
        for pair, table in zip(model.pairs, model.pair_tables):
            where, shape = grid(pair)
            pull, weight = (np.bincount(where, x, shape[0] * shape[1]).reshape(shape) for x in rest())
            # A tree of two levels: a split by the first measure, and within each part by the second.
            outer = _tree(pull.sum(1), weight.sum(1), 1)
            steps = np.empty(shape)
            for value in np.unique(outer):
                part = outer == value
                steps[part] = RATE * _tree(pull[part].sum(0), weight[part].sum(0), 1)
            table += steps
            total += steps.ravel()[where]
    return model


def train(docs: DataFrame, labels: DataFrame, text: str = "text", id: str = "doc_id", label: str = "quality",
          sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """A model fitted on a bounded sample of the documents that ``labels`` marks."""
    marked = labels.select(labels[id].alias("id"), labels[label].cast("double").alias("label")).where("label is not null and id is not null")
    sample = marked.orderBy(F.xxhash64("id"), "id", "label").limit(sample_rows)
    rows = docs.select(docs[id].alias("id"), docs[text].alias("text")).join(F.broadcast(sample), "id").select("label", "text")
    found = rows.mapInArrow(_measured, "label double, measures array<double>").toPandas()
    found = found.assign(measures=found["measures"].map(tuple)).sort_values(["label", "measures"])  # rows come in any order
    values = np.array(found["measures"].tolist(), float).reshape(-1, len(MEASURES))
    return fit(values, found["label"].to_numpy())


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_pieces(batches, 1, PIECE_BYTES):
        values = measure(*text_bytes(batch.column(1)))
        ends = pa.array(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.ListArray.from_arrays(ends, pa.array(values.ravel()))], ["label", "measures"])


def score(docs: DataFrame, model: AdditiveModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of label 1."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        whole = pa.RecordBatch.from_arrays([pa.array(texts, pa.string(), from_pandas=True)], ["text"])
        parts = [model.score(measure(*text_bytes(b.column(0)))) for b in small_pieces([whole], 0, PIECE_BYTES)]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn("score", scored(docs[text]))

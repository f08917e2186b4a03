"""Byte-level BPE encoding and decoding of whole texts.

A text is split by a pattern. In each piece, the pair of neighbouring parts whose union has the
lowest rank in the vocabulary is merged, the leftmost of equals first, until no union is a token.

The pair to merge comes from a segment tree over the piece's byte positions. A leaf holds the rank of
the pair that begins there, an inner node the lesser of its children, so the root leads to the
leftmost minimum. A merge changes two pairs, each in one walk from leaf to root, so a piece of n
bytes takes n log n steps, however long it is.

Defined results: a null text counts as empty and has no ids. Decoding gives back the text's bytes.
Executors read the vocabulary from the same path as the driver. Rows keep their columns; a column
named like a result is replaced.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from listingflow.llm.mapped_rows import with_results
from listingflow.llm.text_bytes import small_pieces
from listingflow.llm.vocabulary import SPLIT_PATTERN, read_ranks

#: Above every rank: no such pair.
NONE = 1 << 40
#: Pieces whose ids a worker keeps, none longer than so many characters.
KEPT_PIECES, KEPT_LENGTH = 400_000, 40
PIECE_BYTES = 4_000_000


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece of text."""
    n = len(piece)
    if piece in ranks:
        return [ranks[piece]]
    leaves = 1 << (n - 1).bit_length()
    tree = [NONE] * (2 * leaves)
    for i in range(n - 1):
        tree[leaves + i] = ranks.get(piece[i:i + 2], NONE)
    for node in range(leaves - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    after = list(range(1, n + 1))  # where the next part begins
    before = list(range(-1, n - 1))

    def put(leaf: int, rank: int) -> None:
        node = leaves + leaf
        tree[node] = rank
        while node > 1:
            node //= 2
            least = min(tree[2 * node], tree[2 * node + 1])
            if tree[node] == least:
                return
            tree[node] = least

    while tree[1] < NONE:
        node = 1
        while node < leaves:
            node = 2 * node if tree[2 * node] == tree[node] else 2 * node + 1
        left = node - leaves
        right = after[left]
        end = after[left] = after[right]
        put(right, NONE)
        put(left, ranks.get(piece[left:after[end]], NONE) if end < n else NONE)
        if end < n:
            before[end] = left
        if before[left] >= 0:
            put(before[left], ranks.get(piece[before[left]:end], NONE))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:after[at]]])
        at = after[at]
    return ids


class _Pieces(dict):
    """Packed token ids by piece of text; frequent short pieces are remembered."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        ids = merge_piece(piece.encode(), self.ranks)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= KEPT_LENGTH:
            if len(self) >= KEPT_PIECES:
                self.clear()
            self[piece] = packed
        return packed


@cache
def encoder(path: str) -> Callable[[str], bytes]:
    """A function from text to packed token ids."""
    ids, pieces = _Pieces(read_ranks(path)), regex.compile(SPLIT_PATTERN)
    return lambda text: b"".join(map(ids.__getitem__, pieces.findall(text)))


@cache
def _tokens(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(path).items()}


def encode(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` and ``token_ids`` in place of the text.

    The ids are unsigned 32-bit integers, lowest byte first.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids = encoder(vocabulary)
        for batch in small_pieces(batches, 1, PIECE_BYTES):
            ids = [to_ids(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["row", "n_tokens", "token_ids"])

    return with_results(docs, [docs[text]], run, {"n_tokens": "long", "token_ids": "binary"}, without=text)


def decode(docs: DataFrame, vocabulary: str, token_ids: str = "token_ids") -> DataFrame:
    """``docs`` with ``decoded``, the bytes of the tokens, in place of column ``token_ids``; null ids give none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(vocabulary)
        for batch in small_pieces(batches, 1, PIECE_BYTES):
            texts = [b"".join(map(tokens.__getitem__, np.frombuffer(x or b"", "<u4").tolist())) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], ["row", "decoded"])

    return with_results(docs, [docs[token_ids]], run, {"decoded": "binary"}, without=token_ids)

"""Fill-in-the-middle rearrangement of texts with piece tables.

A text is cut in three, and a sentinel before each part tells which one it is, so that a model that
reads from left to right learns to fill a gap: prefix, suffix, middle (``psm``), or suffix, prefix,
middle (``spm``). Other texts stay ``plain``.

No text is copied to be rearranged. A document is a list of pieces, each a range of bytes in a
buffer that never changes: the text or the sentinels. Cutting splits pieces, an arrangement orders
the parts, and the inverse order restores them. Digests read piece after piece.

Parts end between units: a word with the white space before it, or the white space at the end. Where a text
is cut and which form it gets depends on the seed and its identifier alone.

Defined results: a null text counts as empty. Empty texts and those that hold a sentinel stay plain. A null
identifier counts as empty text. Rows equal in text and identifier have equal results. An empty
table gives an empty result. Rows keep their other columns; a column named like a result is replaced.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.llm.mapped_rows import with_results
from listingflow.llm.text_bytes import small_pieces, text_bytes, word_bounds

PREFIX, MIDDLE, SUFFIX = range(3)
#: The sentinel of each part.
SENTINELS = ("<P>", "<M>", "<S>")
PLAIN = "plain"
#: The order of the parts in each form.
ARRANGEMENTS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
#: Percent of texts that are rearranged, and percent of those with the suffix first.
RATE, SUFFIX_FIRST = 50, 80
PIECE_BYTES = 4_000_000
REARRANGED = {"n_units": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long",
              "output": "string", "output_sha256": "string"}
RESTORED = {"restored": "string", "restored_sha256": "string"}


class Piece(NamedTuple):
    """Bytes of a buffer, from ``first`` to before ``last``."""

    buffer: memoryview
    first: int
    last: int


def cut(pieces: Sequence[Piece], bounds: Sequence[int]) -> list[list[Piece]]:
    """The parts of a document between ``bounds``, which are bytes from its start in rising order."""
    parts: list[list[Piece]] = [[]]
    at, wanted = 0, list(bounds)
    for buffer, first, last in pieces:
        while wanted and wanted[0] <= at + last - first:
            middle = first + wanted.pop(0) - at
            parts[-1].append(Piece(buffer, first, middle))
            parts.append([])
            at, first = at + middle - first, middle
        parts[-1].append(Piece(buffer, first, last))
        at += last - first
    return parts


def content(pieces: Sequence[Piece]) -> bytes:
    """The document's bytes."""
    return b"".join(buffer[first:last] for buffer, first, last in pieces)


def digest(pieces: Sequence[Piece]) -> str:
    """SHA-256 of the document, in lower-case hexadecimal digits."""
    told = hashlib.sha256()
    for buffer, first, last in pieces:
        told.update(buffer[first:last])
    return told.hexdigest()


class Sentinels:
    """The buffer of sentinels, and what it takes to put parts in order and back."""

    def __init__(self, sentinels: Sequence[str]) -> None:
        self.texts = [s.encode() for s in sentinels]
        buffer = memoryview(b"".join(self.texts))
        bounds = np.cumsum([0, *map(len, self.texts)]).tolist()
        self.pieces = [Piece(buffer, first, last) for first, last in zip(bounds, bounds[1:])]

    def inside(self, text: bytes) -> bool:
        return any(s in text for s in self.texts)

    def arranged(self, parts: Sequence[list[Piece]], form: str) -> list[Piece]:
        """The parts in the order of ``form``, each behind its sentinel."""
        return [piece for part in ARRANGEMENTS[form] for piece in (self.pieces[part], *parts[part])]

    def restored(self, output: bytes, form: str) -> list[Piece]:
        """The text's pieces from its rearranged output: cut at the sentinels, and put in the inverse order."""
        whole = [Piece(memoryview(output), 0, len(output))]
        if form == PLAIN:
            return whole
        order, bounds, at = ARRANGEMENTS[form], [], 0
        for part in order:
            first = output.index(self.texts[part], at)
            at = first + len(self.texts[part])
            bounds += [first, at]
        parts = cut(whole, bounds)[2::2]
        return [piece for part in range(len(order)) for piece in parts[order.index(part)]]


def rearrange(docs: DataFrame, text: str = "text", id: str = "doc_id", seed: int = 42, rate: int = RATE,
              suffix_first: int = SUFFIX_FIRST, sentinels: Sequence[str] = SENTINELS) -> DataFrame:
    """``docs`` with the rearranged ``output``, its ``form`` and its digest in place of the text.

    Also n_units, and the characters in the prefix and the middle (null if plain).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = Sentinels(sentinels)
        for batch in small_pieces(batches, 1, PIECE_BYTES):
            rows = []
            for data, ends, name in zip(*_units(batch.column(1)), batch.column(2).to_pylist()):
                one, other, drawn, turn = struct.unpack_from(">4I", hashlib.sha256(f"{seed}:{name}".encode()).digest())
                pieces, form, chars, n = [Piece(memoryview(data), 0, len(data))], PLAIN, (None, None), len(ends) - 1
                if data and drawn % 100 < rate and not marks.inside(data):
                    form = "spm" if turn % 100 < suffix_first else "psm"
                    bounds = sorted((int(ends[one % (n + 1)]), int(ends[other % (n + 1)])))
                    chars = _characters(data[:bounds[0]]), _characters(data[bounds[0]:bounds[1]])
                    pieces = marks.arranged(cut(pieces, bounds), form)
                rows.append((n, form, *chars, content(pieces), digest(pieces)))
            yield _batch(batch.column(0), rows, REARRANGED)

    name = F.coalesce(docs[id].cast("string"), F.lit(""))
    return with_results(docs, [docs[text], name], run, REARRANGED, without=text)


def restore(docs: DataFrame, output: str = "output", form: str = "form", sentinels: Sequence[str] = SENTINELS) -> DataFrame:
    """``docs`` with the original text as ``restored``, and its digest, in place of the output."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = Sentinels(sentinels)
        for batch in small_pieces(batches, 1, PIECE_BYTES):
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            documents = [marks.restored(t or b"", f or PLAIN) for t, f in zip(texts, batch.column(2).to_pylist())]
            yield _batch(batch.column(0), [(content(d), digest(d)) for d in documents], RESTORED)

    return with_results(docs, [docs[output], docs[form]], run, RESTORED, without=output)


def _units(texts: pa.Array) -> tuple[list[bytes], list[np.ndarray]]:
    """The bytes of each text, and where its units end, beginning with 0."""
    data, bounds = text_bytes(texts)
    apart = np.insert(data, bounds[1:], 10)  # a line break behind each text keeps their words apart
    starts = bounds + np.arange(len(bounds))
    _, ends = word_bounds(apart)
    first = np.searchsorted(ends, starts, "right")
    whole, places = data.tobytes(), []
    for row, (start, stop) in enumerate(zip(starts, starts[1:] - 1)):
        of_words = ends[first[row]:first[row + 1]] - start
        last = of_words[-1] if len(of_words) else 0
        places.append(np.concatenate([[0], of_words, [stop - start] if stop - start > last else []]).astype(np.int64))
    return [whole[a:b] for a, b in zip(bounds.tolist(), bounds[1:].tolist())], places


def _characters(data: bytes) -> int:
    """Characters in UTF-8 bytes: those that do not go on with an earlier one."""
    return int(np.count_nonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80))


def _batch(row: pa.Array, rows: list[tuple], results: dict[str, str]) -> pa.RecordBatch:
    columns = [pa.array(values, pa.int64()) if kind == "long" else pa.array(values, pa.binary()).view(pa.string())
               for values, kind in zip(zip(*rows), results.values())]
    return pa.RecordBatch.from_arrays([row, *columns], ["row", *results])

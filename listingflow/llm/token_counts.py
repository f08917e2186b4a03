"""Tokens of the sections of a text, from one encoding of the whole text.

Encoding sections one by one miscounts, because merging and splitting stop at their edges. Here each
text is encoded once as a whole. Every token has a span of bytes, which is joined to the sections by
binary search. A token that crosses a boundary goes to the section that holds most of its bytes, the
first of equals, so that the counts of the sections add up to the count of the text.

Sections are what a separator leaves apart; the separator belongs to the section it ends.

The tokenizer library cannot split very long runs of white space. Texts with one are encoded by
``byte_bpe``, which gives the same tokens.

Defined results: a null or empty text has no tokens and one section without tokens. Executors read
the vocabulary from the same path as the driver. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from listingflow.llm.byte_bpe import encoder
from listingflow.llm.text_bytes import small_pieces
from listingflow.llm.vocabulary import SPLIT_PATTERN, read_ranks

PIECE_BYTES = 4_000_000
#: Characters of white space in a row that the tokenizer library splits safely.
LONG_SPACE = 100_000


@cache
def _encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding, and the bytes in each of its tokens."""
    ranks = read_ranks(path)
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


def token_ids(text: str, path: str) -> np.ndarray:
    """The ids of a text's tokens."""
    if len(text) > LONG_SPACE and max(map(len, re.findall(r"\s+", text)), default=0) > LONG_SPACE:
        return np.frombuffer(encoder(path)(text), "<u4").astype(np.int64)
    return np.array(_encoding(path)[0].encode_ordinary(text), np.int64)


def section_of_tokens(ends: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The section that each token counts for.

    ``ends`` has the byte behind each token, ``bounds`` the first byte of each section and the text's size.
    """
    begins = np.append(0, ends[:-1])
    first = np.searchsorted(bounds[1:-1], begins, "right")
    last = np.searchsorted(bounds[1:-1], ends - 1, "right")
    for token in np.flatnonzero(first < last):
        sections = np.arange(first[token], last[token] + 1)
        inside = np.minimum(bounds[sections + 1], ends[token]) - np.maximum(bounds[sections], begins[token])
        first[token] = sections[np.argmax(inside)]
    return first


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text", id: str = "doc_id",
                 separator: str = "\n") -> DataFrame:
    """``id``, n_tokens, n_crossing (boundaries inside a token) and section_tokens, by row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = _encoding(vocabulary)[1]
        for batch in small_pieces(batches, 1, PIECE_BYTES):
            totals, crossing, sections = [], [], []
            for value in batch.column(1).to_pylist():
                whole = value or ""
                ends = np.cumsum(sizes[token_ids(whole, vocabulary)])
                parts = np.array([len(x.encode()) for x in whole.split(separator)])
                parts[:-1] += len(separator.encode())
                bounds = np.append(0, np.cumsum(parts))
                counts = np.bincount(section_of_tokens(ends, bounds), minlength=len(parts)) if len(ends) else np.zeros(len(parts), np.int64)
                inner = bounds[1:-1]
                totals.append(len(ends))
                crossing.append(len(inner) - int(np.isin(inner, ends).sum()))
                sections.append(counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()), pa.array(crossing, pa.int64()), pa.array(sections, pa.list_(pa.int64()))],
                ["id", "n_tokens", "n_crossing", "section_tokens"])

    schema = StructType([StructField("id", docs.schema[id].dataType), StructField("n_tokens", LongType()),
                         StructField("n_crossing", LongType()), StructField("section_tokens", ArrayType(LongType()))])
    return docs.select(docs[id].alias("id"), docs[text].alias("text")).mapInArrow(run, schema)

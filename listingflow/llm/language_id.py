"""Language identification by compression.

A text is compressed once for each language, with a dictionary of raw text in that language, and
belongs to the language that leaves it smallest. Only letters count, in lower case, with a space for
everything between words, so capitals, symbols and numbers do not mislead. Texts are compressed in blocks, because a long
text soon becomes its own dictionary; the sizes of all blocks add up.

The score is the confidence in the choice: how far the winner's size lies below the runner-up's, as a
share of it, through a fixed curve. ``accepted`` is false where the margin is too narrow to tell.

The dictionaries come from at most ``SAMPLE_ROWS`` different labelled texts for each language, those with
the smallest hashes, of which the first ``SAMPLE_CHARS`` characters are learned. They hold
``DICTIONARY_BYTES`` each, so they travel with the tasks. Predictions read whole texts.

Defined results: texts that are null or have no letter are ``und`` with a score of 0 and not accepted.
Rows without text or language are not learned from. An empty table gives an empty result; without
any labelled text, every text is ``und``. Rows keep their columns; a column named like a result is
replaced.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_ROWS = 400
DICTIONARY_BYTES = 64_000
#: Characters of one sample text and bytes of one block.
SAMPLE_CHARS = 2_000
BLOCK_BYTES = 4_000
#: Short matches count, as languages differ in word endings and small words.
PACKING = zstandard.ZstdCompressionParameters(
    strategy=zstandard.STRATEGY_LAZY2, min_match=4, target_length=32, search_log=4,
    window_log=18, chain_log=16, hash_log=16, write_content_size=0)
#: The least share by which the best size must lie below the next.
MARGIN = 0.002
UNKNOWN = "und"
#: What is neither a letter nor part of one.
_BETWEEN = re.compile(r"[\W\d_]+")


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", sample_rows: int = SAMPLE_ROWS) -> dict[str, bytes]:
    """A raw-text dictionary for each language, from a bounded sample of its rows."""
    rows = labelled.select(labelled[lang].alias("lang"), F.substring(labelled[text], 1, SAMPLE_CHARS).alias("text"))
    rows = rows.where("lang is not null and text rlike '\\\\p{L}'").withColumn("draw", F.xxhash64("text"))
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    drawn = rows.select("lang", "draw").distinct().withColumn("nth", nth).where(F.col("nth") <= sample_rows)
    sample = rows.join(F.broadcast(drawn), ["lang", "draw"]).groupBy("lang", "nth").agg(F.min("text").alias("text")).collect()
    texts: dict[str, bytes] = {}
    for row in sorted(sample, key=lambda r: (r["lang"], r["nth"])):
        texts[row["lang"]] = texts.get(row["lang"], b"") + letters(row["text"]).encode() + b" "
    return {name: told[:DICTIONARY_BYTES] for name, told in texts.items()}


def letters(text: str) -> str:
    """The text's words in lower case, with one space between them."""
    return _BETWEEN.sub(" ", text.lower()).strip()


class _Sizes:
    """Compressed sizes of texts under each language's dictionary."""

    def __init__(self, dictionaries: Mapping[str, bytes]) -> None:
        self.names = sorted(dictionaries)
        self.packers = []
        for name in self.names:
            told = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            told.precompute_compress(compression_params=PACKING)
            self.packers.append(zstandard.ZstdCompressor(dict_data=told, compression_params=PACKING))

    def choose(self, text: str | None) -> tuple[str, float, bool]:
        words = letters(text or "")
        if not self.names or not any(map(str.isalpha, words)):  # fractions and raised numbers may be left
            return UNKNOWN, 0.0, False
        data = memoryview(words.encode())
        blocks = [data[at:at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]
        sizes = [sum(len(packer.compress(b)) for b in blocks) for packer in self.packers]
        order = sorted(range(len(sizes)), key=sizes.__getitem__)
        margin = 1 - sizes[order[0]] / sizes[order[1]] if len(order) > 1 else 1.0
        return self.names[order[0]], math.tanh(20 * margin) / 2 + 0.5, margin >= MARGIN


def identify(docs: DataFrame, dictionaries: Mapping[str, bytes], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``accepted``."""
    @F.pandas_udf("lang string, score double, accepted boolean")
    def chosen(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        sizes = _Sizes(dictionaries)
        for texts in batches:
            yield pd.DataFrame([sizes.choose(t) for t in texts], columns=["lang", "score", "accepted"])

    found = docs.withColumn("lang_pred", chosen(docs[text]))
    return found.withColumns({"score": F.col("lang_pred.score"), "accepted": F.col("lang_pred.accepted"),
                              "lang_pred": F.col("lang_pred.lang")})


def fold(id: Column, folds: int) -> Column:
    """The fold of a row: CRC-32 of its identifier as text, modulo ``folds``."""
    return F.crc32(id.cast("string")) % folds

"""Exact deduplication by sorting content.

Texts are equal when they are identical after each run of white space became one space. The rows
are range-partitioned by their normalised text with sampled splitters and sorted outside memory,
so equal texts lie next to each other. Comparing whole neighbouring texts then finds the smallest
identifier of each group.

A splitter holds the start of a text and a hash of all of it, so its size is bounded however long
the texts are. It also holds one of ``PIECES`` slices of the identifiers: a text that a large share
of all rows repeat is sorted as that many separate groups. The first row and the size of each are then
merged by SHA-256 of the text.

Defined results: a null text counts as empty, and all empty texts are one group. Of rows equal in
text and identifier, one stays. Null identifiers come last, so a row without one stays only if all
its copies lack one too. An empty table gives an empty result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: One or more of the characters that separate words: space, tab and line breaks (9 to 13).
WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Slices in which the copies of one text are sorted.
PIECES = 64
#: Characters of the text that a splitter holds.
HEAD = 32


def normalized(text: Column) -> Column:
    """The text with each run of white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def mark_copies(docs: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: ``id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    ``keep_id`` is the smallest identifier of the row's group, ``kept`` marks the one row of the
    group that stays, and ``digest`` is the binary SHA-256 of the normalised text.
    """
    content = docs.select(docs[id].alias("id"), normalized(docs[text]).alias("content"))
    keys = {"head": F.substring("content", 1, HEAD), "content_hash": F.xxhash64("content"),
            "piece": F.pmod(F.xxhash64("id"), F.lit(PIECES))}
    same = Window.partitionBy(*keys, "content")
    equal = same.orderBy(F.col("id").asc_nulls_last())
    ranked = (content.withColumns(keys)
              .repartitionByRange(*keys)
              .select("id", F.unhex(F.sha2("content", 256)).alias("digest"),
                      F.row_number().over(equal).alias("place"), F.count("*").over(same).alias("size"))
              .checkpoint())
    groups = (ranked.where("place = 1").groupBy("digest")  # the smallest identifier of each slice
              .agg(F.min("id").alias("keep_id"), F.sum("size").alias("group_size"))
              .where("group_size > 1")
              .checkpoint())  # read back, it is joined like any table, so that a hot text can be split
    alone = F.col("group_size").isNull()
    return ranked.join(groups, "digest", "left").select(
        "id", F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (alone | (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("place") == 1))).alias("kept"),
        "digest")


def drop_copies(docs: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """The rows of ``docs``, with all their columns, that stay when copies go."""
    stay = mark_copies(docs, text, id).where("kept").select("id", "digest")
    return keep_rows(docs, stay, id, F.unhex(F.sha2(normalized(docs[text]), 256)))


def keep_rows(docs: DataFrame, stay: DataFrame, id: str, digest: Column) -> DataFrame:
    """One row of ``docs`` for each ``id`` and ``digest`` in ``stay``, with all columns of ``docs``."""
    rows = docs.select(F.struct("*").alias("row"), docs[id].alias("row_id"), digest.alias("row_digest"))
    found = rows.join(stay, rows["row_id"].eqNullSafe(stay["id"]) & (rows["row_digest"] == stay["digest"]), "left_semi")
    same = Window.partitionBy("row_id", "row_digest").orderBy(F.xxhash64("row"))
    return found.withColumn("copy", F.row_number().over(same)).where("copy = 1").select("row.*")

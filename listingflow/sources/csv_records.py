"""Large CSV files cut into records by many tasks, although quoted values may hold newlines.

Whether a newline ends a record depends on all quotes before it: their number is even outside of quoted values, as
quotes inside are doubled. Spark reads a file as lines, in blocks. One pass counts the quotes of each block,
and their running sum tells whether a block begins inside a quoted value. In a second pass each task puts the
lines of its blocks together to records. Only the first and last record of a block may reach into others; their
pieces are joined in the end.

Where a file's first line ends in a carriage return and a newline, so do all, and both count as one newline.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listingflow.sources.scratch import materialize

#: A piece that goes on with a record of an earlier block, and one that begins a record.
REST, START = 0, 1


def split_records(spark: SparkSession, files: list[str]) -> DataFrame:
    """The records of headed CSV files as column ``record``, without headers and line ends.

    The records are written to the checkpoint folder once.
    """
    lines = spark.read.option("lineSep", "\n").text(files).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    in_order = Window.partitionBy("file").orderBy("block")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    first = F.min_by(F.col("value").endswith("\r"), "nth")
    counted = lines.withColumn("nth", F.monotonically_increasing_id()).groupBy("file", "block").agg(
        F.sum(quotes).alias("quotes"), first.alias("return"))
    blocks = counted.select(
        "file", "block", F.first("return").over(in_order).alias("return"),
        (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("inside"))
    # One row for each block of 128 MB, so it fits everywhere. The lines must stay in their order.
    placed = lines.join(F.broadcast(blocks), ["file", "block"], "left").select(
        "file", "block", F.coalesce("inside", F.raise_error(F.lit("the files were cut into other blocks; read them again"))
                                    .cast("boolean")).alias("inside"),
        F.when(F.col("return"), F.regexp_replace("value", r"\r\z", "")).otherwise(F.col("value")).alias("value"))
    found = materialize(placed.mapInArrow(_records, "file string, block long, piece int, record string"), "csv-records")
    whole = found.where("piece is null").select("record")
    nth = F.sum("piece").over(Window.partitionBy("file").orderBy("block", "piece"))
    pieces = F.array_sort(F.collect_list(F.struct("block", "piece", "record")))
    joined = (found.where("piece is not null").withColumn("nth", nth).groupBy("file", "nth")
              .agg(F.array_join(F.transform(pieces, lambda p: p["record"]), "").alias("record")))
    return (whole.unionByName(joined.select("record"))
            .select(F.regexp_replace("record", r"\n\z", "").alias("record")).where("record <> ''"))


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole records of each block (without ``piece``), and the pieces at its ends."""
    key, inside, held, kind = None, False, "", START

    def piece() -> pa.RecordBatch:
        return _batch(*key, [kind], pa.array([held], pa.string()))

    for batch in batches:
        blocks = batch.column(1).to_numpy()
        files = batch.column(0).dictionary_encode().indices.to_numpy()
        cuts = np.flatnonzero((blocks[1:] != blocks[:-1]) | (files[1:] != files[:-1])) + 1
        for first, last in zip([0, *cuts.tolist()], [*cuts.tolist(), len(blocks)]):
            part = batch.slice(first, last - first)
            lines = part.column(3)
            if key != (now := (part.column(0)[0].as_py(), part.column(1)[0].as_py())):
                if held:
                    yield piece()
                key, inside, held, kind = now, part.column(2)[0].as_py(), "", START
                kind = REST if inside else START
                lines = lines.slice(1) if key[1] == 0 else lines  # the header
            if not len(lines):
                continue
            odd = (np.cumsum(np.append(inside, pc.count_substring(lines, '"').to_numpy())) % 2).astype(bool)
            starts = np.flatnonzero(~odd[:-1])
            text = pc.binary_join_element_wise(lines, "", "\n")
            inside = bool(odd[-1])
            rest = starts[0] if len(starts) else len(lines)
            held += "".join(text.slice(0, rest).to_pylist())
            if held and (len(starts) or not inside):
                yield piece() if kind == REST else _batch(*key, [None], pa.array([held], pa.string()))
                held = ""
            if not len(starts):
                continue
            kind = START
            bounds = np.append(starts, len(lines))
            if inside:  # the last record goes on
                held = "".join(text.slice(starts[-1]).to_pylist())
                bounds = bounds[:-1]
            _, offsets, data = text.buffers()
            offsets = np.frombuffer(offsets, np.int32)[text.offset + bounds]
            whole = pa.Array.from_buffers(pa.string(), len(bounds) - 1, [None, pa.py_buffer(offsets), data])
            yield _batch(*key, [None] * len(whole), whole)
    if held:
        yield piece()


def _batch(file: str, block: int, pieces: list[int | None], records: pa.Array) -> pa.RecordBatch:
    n = len(records)
    return pa.RecordBatch.from_arrays([pa.array([file] * n, pa.string()), pa.array([block] * n, pa.int64()),
                                       pa.array(pieces, pa.int32()), records], ["file", "block", "piece", "record"])

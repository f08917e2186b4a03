"""Headed CSV exports of raw listings, bound to columns by header name.

Spark's CSV reader maps columns by position, taking the names from one file's
header. Exports often mix files whose columns come in different orders, so the
reader first looks at each file's header line (one short read per file through
the Hadoop FileSystem API, many at a time), groups files by layout, reads each
layout with a schema in that order, and unions the groups by name. Compressed files
are unpacked as their names' endings tell.

With ``multi_line=True`` quoted values may hold newlines, and Spark's reader takes each file in one task.
Larger plain files are therefore cut into records by ``csv_records``, which many tasks share.
"""

import csv
import io
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingflow.schemas import RAW_COLUMNS
from listingflow.sources.csv_records import split_records
from listingflow.sources.files import codec_of, first_line, place

#: Header lines that are read at the same time.
HEADER_READS = 32
#: Plain files with quoted newlines that are larger than this are read by many tasks.
LARGE_FILE = 256 * 1024 * 1024


def list_data_files(spark: SparkSession, path: str) -> dict[str, int]:
    """Data files at any depth below ``path`` (a file, a folder or a glob) and their sizes, without hidden ones and markers."""
    fs, found = place(spark, path)
    out = {}
    for status in fs.globStatus(found) or []:
        root = status.getPath().toString()
        files = fs.listFiles(status.getPath(), True)
        while files.hasNext():
            file = files.next()
            name = file.getPath().toString()
            if not any(part.startswith(("_", ".")) for part in name[len(root):].split("/")):
                out[name] = file.getLen()
    return dict(sorted(out.items()))


def header_of(spark: SparkSession, file_path: str, sep: str = ",") -> tuple[str, ...]:
    """Column names from the first line of a headed CSV file; none for an empty file."""
    line = first_line(spark, file_path).lstrip("﻿")
    return tuple(next(csv.reader(io.StringIO(line), delimiter=sep), []))


def read_csv(spark: SparkSession, path: str, columns=RAW_COLUMNS, multi_line: bool = False,
             sep: str = ",", large_file: int = LARGE_FILE) -> DataFrame:
    """Read headed CSV files into ``columns`` (all text), binding by header name.

    A quote inside a value is escaped by doubling it; an empty field (quoted or
    not) reads as null. Columns missing from a file read as null; extra ones are
    dropped. No type is inferred. A path without files is an error, and so is a file whose header
    names none of ``columns``, so that a wrong export is never taken for an empty one.
    """
    files = list_data_files(spark, path)
    if not files:
        raise FileNotFoundError(f"no CSV files under {path}")
    layouts: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(HEADER_READS) as pool:
        for f, header in zip(files, pool.map(lambda f: header_of(spark, f, sep), files)):
            if header and not set(header) & set(columns):
                raise ValueError(f"{f} has none of the wanted columns; its header names {', '.join(header[:20])}")
            layouts.setdefault(header, []).append(f)
    options = {"escape": '"', "sep": sep}
    parts = []
    for header, group in sorted(layouts.items()):
        large = [f for f in group if multi_line and files[f] > large_file and codec_of(spark, f) is None]
        small = [f for f in group if f not in set(large)]
        places = [f"c{n}" for n in range(len(header))]
        found = []
        if small:
            schema = T.StructType([T.StructField(n, T.StringType(), True) for n in places])
            found.append(spark.read.schema(schema).option("header", True).option("multiLine", multi_line)
                         .option("enforceSchema", True).options(**options).csv(small))
        if large:
            record = F.from_csv("record", ", ".join(f"{n} string" for n in places), options)
            found.append(split_records(spark, large).select(record.alias("r")).select("r.*"))
        parts += [df.select(*[F.col(places[header.index(c)]).alias(c) if c in header else F.lit(None).cast("string").alias(c)
                              for c in columns]) for df in found]
    return reduce(DataFrame.unionByName, parts)

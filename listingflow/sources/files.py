"""Small files and folder names on any file system that Spark can reach."""

import os
import uuid

from pyspark.sql import SparkSession


def place(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and its path there."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    fs, found = place(spark, path)
    return fs.exists(found)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder; none if it does not exist."""
    fs, found = place(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(found)) if fs.exists(found) else []


def codec_of(spark: SparkSession, path: str):
    """What unpacks a file, as its name's ending tells; None for a plain one."""
    factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(spark._jsc.hadoopConfiguration())
    return factory.getCodec(place(spark, path)[1])


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file, unpacked if need be; empty for an empty file."""
    fs, found = place(spark, path)
    jvm, codec = spark._jvm, codec_of(spark, path)
    stream = fs.open(found)
    try:
        unpacked = codec.createInputStream(stream) if codec and fs.getFileStatus(found).getLen() else stream
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(unpacked, "UTF-8")).readLine() or ""
    finally:
        stream.close()


def create_once(spark: SparkSession, path: str, line: str) -> bool:
    """Create a file with one line of text; false if it exists. Others see the whole file or none.

    Of several that create the same file at once, one succeeds: on a local disk by a link, elsewhere by a
    rename that replaces nothing. Object stores without such a rename allow one writer at a time.
    """
    folder, name = path.rsplit("/", 1)
    fs, draft = place(spark, f"{folder}/.{name}-{uuid.uuid4().hex}")
    stream = fs.create(draft)
    try:
        stream.write(bytearray(line.encode()))
    finally:
        stream.close()
    try:
        if fs.getScheme() == "file":
            os.link(draft.toUri().getPath(), place(spark, path)[1].toUri().getPath())
        else:
            hadoop = spark._jvm.org.apache.hadoop.fs
            no_options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
            hadoop.FileContext.getFileContext(draft.toUri(), spark._jsc.hadoopConfiguration()).rename(
                draft, hadoop.Path(path), no_options)
        return True
    except Exception:
        if path_exists(spark, path):
            return False
        raise
    finally:
        fs.delete(draft, False)

"""The curated collection: a document store read under the curated schema.

An endpoint names a data source format and its options. The default is a Parquet
folder, of which ``read_collection`` knows the current version; a document store is used by naming its connector format and options
(for example ``format="mongodb"`` with ``database`` and ``collection``), which
then must be on the classpath.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from listingflow.operators.cleaning import conform_schema
from listingflow.schemas import CURATED_SCHEMA
from listingflow.sources.scratch import CODEC, materialize
from listingflow.sources.versions import Folders


@dataclass(frozen=True)
class Endpoint:
    """Where a collection lives: a path and/or a data source format with options."""

    path: str | None = None
    format: str = "parquet"
    options: dict = field(default_factory=dict)


def _as_endpoint(target) -> Endpoint:
    return target if isinstance(target, Endpoint) else Endpoint(path=target)


def read_collection(spark: SparkSession, endpoint, schema: T.StructType = CURATED_SCHEMA) -> DataFrame:
    """Scan the whole collection, conformed to ``schema`` by exact field name.

    Fields outside the schema (such as a document ``_id``) are discarded and absent
    ones read as null; values, nulls and empty lists are kept as stored. In a folder that
    others filled, the columns of all Parquet files count, not only those of the first; a connector gets the schema.
    """
    ep = _as_endpoint(endpoint)
    reader = spark.read.format(ep.format).options(**ep.options)
    if ep.format != "parquet":
        df = reader.schema(schema).load(ep.path) if ep.path else reader.schema(schema).load()
    elif written := Folders(spark, ep.path).read():
        df = reader.load([f"{ep.path.rstrip('/')}/{name}" for name in written])
    else:
        df = reader.option("mergeSchema", True).load(ep.path)
    return conform_schema(df, schema)


def write_collection(df: DataFrame, endpoint) -> None:
    """Replace the collection's contents with ``df``, which may be computed from the collection itself.

    Parquet rows are written beside the old ones, which stay readable until the new ones are complete.
    If writing fails, nothing changes. A connector overwrites in its own way; it gets rows that are
    already computed, so a failing computation never empties the store.
    """
    ep = _as_endpoint(endpoint)
    if ep.format != "parquet":
        writer = materialize(df, "collection").write.format(ep.format).options(**ep.options).mode("overwrite")
        writer.save(ep.path) if ep.path else writer.save()
        return
    folders = Folders(df.sparkSession, ep.path)
    name = folders.reserve()
    try:
        df.write.options(**{"compression": CODEC, **ep.options}).mode("overwrite").parquet(f"{folders.path}/{name}")
    except Exception:
        folders.give_back(name)
        raise
    folders.switch(lambda old: [name])

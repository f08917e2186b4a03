"""The serving table: one row per review code, the latest values per column.

Parquet has no in-place update, so the table is kept as a log of upserted rows,
one folder per writer and batch, and resolved when read: for every review
code and every column, the latest non-null value wins, ordered by source (an
imported snapshot before messages), then message timestamp, partition and
offset. Writing a batch replaces only that writer's folder for it (dynamic partition
overwrite), so writers that number their batches alike never meet, and a batch written again after a
failure changes nothing. The resolution does not depend on how messages were grouped into batches.

Which folders count is an entry of ``versions.Folders``, which writers, compaction and purges all check: a
batch that was being written while the log was replaced is written to the new log as well.

To serve from a real index instead, write each resolved batch with that index's
connector keyed by ``review_id_indexed`` (for example an upsert with a mapping id).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingflow.operators.cleaning import conformed_columns
from listingflow.schemas import SERVING_KEY, SERVING_SCHEMA
from listingflow.sources.collection import Endpoint
from listingflow.sources.files import path_exists
from listingflow.sources.scratch import CODEC
from listingflow.sources.versions import Folders

ORDER_FIELDS = [
    T.StructField("_source", T.IntegerType(), True),
    T.StructField("_timestamp", T.TimestampType(), True),
    T.StructField("_partition", T.IntegerType(), True),
    T.StructField("_offset", T.LongType(), True),
]
ROW_SCHEMA = T.StructType(SERVING_SCHEMA.fields + ORDER_FIELDS)
LOG_SCHEMA = T.StructType(ROW_SCHEMA.fields + [
    T.StructField("writer", T.StringType(), True), T.StructField("batch", T.LongType(), True)])
SNAPSHOT_SOURCE, MESSAGE_SOURCE = 0, 1
SNAPSHOT_WRITER, COMPACTED_WRITER = "snapshot", "compacted"
#: The folder of a new table's batches.
FIRST_LOG = "log"


def latest_values(rows: DataFrame, key: str = SERVING_KEY) -> DataFrame:
    """Resolve logged rows to one row per key: per column, the latest non-null value."""
    order = F.struct("_source", "_timestamp", "_partition", "_offset")
    values = [c for c in SERVING_SCHEMA.fieldNames() if c != key]
    aggs = {c: F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)) for c in values}
    resolved = rows.groupBy(key).agg(*[aggs[c].alias(c) for c in values])
    return resolved.select(*SERVING_SCHEMA.fieldNames())


def winning_rows(rows: DataFrame, key: str = SERVING_KEY) -> DataFrame:
    """The logged rows without the values that later ones replaced, each value with its own order.

    A key has one row for each message that still holds a latest value, so a message
    that arrives late meets the same competitors as before.
    """
    fields = [f.name for f in ORDER_FIELDS]
    at = F.struct(*fields)
    values = [c for c in SERVING_SCHEMA.fieldNames() if c != key]
    latest = rows.groupBy(key).agg(F.max(at).alias("_last"), *[
        F.max_by(F.struct(at.alias("at"), F.col(c).alias("value")), F.when(F.col(c).isNotNull(), at)).alias(c) for c in values])
    holders = F.array_distinct(F.array_compact(F.array("_last", *[F.col(c)["at"] for c in values])))
    return latest.withColumn("_at", F.explode(holders)).select(
        key, *[F.when(F.col(c)["at"].eqNullSafe(F.col("_at")), F.col(c)["value"]).alias(c) for c in values],
        *[F.col("_at")[f].alias(f) for f in fields])


def upsert_to_index(scored: DataFrame, endpoint, key: str = SERVING_KEY) -> None:
    """Upsert one batch into an external index through its Spark connector.

    The batch is first resolved to one row per ``key`` (latest non-null values), so
    the index receives each document once per batch. ``endpoint`` names the
    connector format and options (for example ``Endpoint(format="es", options=
    {"es.resource": "catalog", "es.nodes": ...})``); the document id and the upsert
    operation are set from ``key``.
    """
    ep = endpoint if isinstance(endpoint, Endpoint) else Endpoint(path=endpoint)
    rows = scored.select(
        *conformed_columns(scored, SERVING_SCHEMA),
        F.lit(MESSAGE_SOURCE).alias("_source"),
        F.col("timestamp").alias("_timestamp"),
        F.col("partition").cast("int").alias("_partition"),
        F.col("offset").cast("long").alias("_offset")).where(F.col(key).isNotNull())
    options = {"es.mapping.id": key, "es.write.operation": "upsert", **ep.options}
    writer = latest_values(rows, key).write.format(ep.format).options(**options).mode("append")
    if ep.path:
        writer.save(ep.path)
    else:
        writer.save()


def purge_index(spark: SparkSession, endpoint) -> None:
    """Remove every document from an external index and keep the index.

    An empty batch overwrites it: connectors that keep documents by id delete those they hold, and
    leave the index with its mapping.
    """
    ep = endpoint if isinstance(endpoint, Endpoint) else Endpoint(path=endpoint)
    writer = spark.createDataFrame([], SERVING_SCHEMA).write.format(ep.format).options(**ep.options).mode("overwrite")
    if ep.path:
        writer.save(ep.path)
    else:
        writer.save()


class ServingTable:
    """A keyed serving table stored under ``path`` (see the module notes)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.folders = Folders(spark, path, first=[FIRST_LOG])

    def _log(self) -> str:
        """The folder that batches are written to: the last one read."""
        return self.folders.read()[-1]

    def _write(self, rows: DataFrame, writer: str, batch_id: int) -> None:
        """Write a batch to the log; if another log was opened meanwhile, write it there too.

        The old log may have been compacted or purged before the batch was complete.
        """
        batch = rows.withColumn("writer", F.lit(writer)).withColumn("batch", F.lit(batch_id).cast("long"))
        log = None
        while log != (log := self._log()):
            self._put(batch, log, "dynamic")

    def _put(self, rows: DataFrame, folder: str, overwriting: str = "static") -> None:
        (rows.select(*LOG_SCHEMA.fieldNames()).write.mode("overwrite").option("partitionOverwriteMode", overwriting)
         .partitionBy("writer", "batch").parquet(f"{self.path}/{folder}", compression=CODEC))

    def _new_log(self) -> str:
        name = self.folders.reserve()
        self._put(self.spark.createDataFrame([], LOG_SCHEMA), name)
        return name

    def logged_rows(self, folders: list[str] | None = None) -> DataFrame:
        """The rows of all batches that count, as written."""
        paths = [f"{self.path}/{name}" for name in folders or self.folders.read()]
        return self.spark.read.schema(ROW_SCHEMA).option("recursiveFileLookup", True).parquet(*paths)

    def create(self) -> "ServingTable":
        """Create the table empty (its schema is fixed), or keep it if it exists."""
        if not path_exists(self.spark, f"{self.path}/{self._log()}"):
            self.spark.createDataFrame([], LOG_SCHEMA).write.mode("append").partitionBy("writer", "batch").parquet(
                f"{self.path}/{self._log()}")
        return self

    def upsert(self, scored: DataFrame, batch_id: int, writer: str = "upsert") -> None:
        """Merge scored message rows, keyed by review code, as batch ``batch_id`` of ``writer``.

        ``scored`` holds the serving columns plus ``timestamp``, ``partition`` and
        ``offset`` of each message. Writing the same batch again replaces it, so each run
        that counts its batches anew needs a ``writer`` name of its own.
        """
        rows = scored.select(
            *conformed_columns(scored, SERVING_SCHEMA),
            F.lit(MESSAGE_SOURCE).alias("_source"),
            F.col("timestamp").alias("_timestamp"),
            F.col("partition").cast("int").alias("_partition"),
            F.col("offset").cast("long").alias("_offset"))
        self._write(rows.where(F.col(SERVING_KEY).isNotNull()), writer, batch_id)

    def import_snapshot(self, snapshot: DataFrame) -> None:
        """Load an existing index snapshot; any message value later overrides it."""
        rows = snapshot.select(
            *conformed_columns(snapshot, SERVING_SCHEMA),
            F.lit(SNAPSHOT_SOURCE).alias("_source"),
            F.lit(None).cast("timestamp").alias("_timestamp"),
            F.lit(None).cast("int").alias("_partition"),
            F.lit(None).cast("long").alias("_offset"))
        self._write(rows.where(F.col(SERVING_KEY).isNotNull()), SNAPSHOT_WRITER, 0)

    def read(self) -> DataFrame:
        """The resolved table: one row per review code, serving columns."""
        return latest_values(self.logged_rows())

    def compact(self) -> None:
        """Put one batch in place of all earlier ones, without changing what readers see.

        It may run at any time, also while a stream writes. Batches go to a new log from the start on, and the
        earlier ones are read, resolved and replaced in one step. A failure changes no result.
        """
        log, resolved = self._new_log(), self.folders.reserve()
        earlier = self.folders.switch(lambda read: read + [log])[:-1]
        rows = winning_rows(self.logged_rows(earlier))
        self._put(rows.withColumn("writer", F.lit(COMPACTED_WRITER)).withColumn("batch", F.lit(0).cast("long")), resolved)
        now = self.folders.switch(lambda read: [resolved, *read[len(earlier):]] if read[:len(earlier)] == earlier else read)
        if resolved not in now:  # the table was purged or compacted by someone else
            self._put(self.spark.createDataFrame([], LOG_SCHEMA), resolved)
            self.folders.give_back(resolved)

    def purge(self) -> None:
        """Remove every row, also those from before earlier compactions, and keep the table."""
        log = self._new_log()
        self.folders.switch(lambda read: [log])
        for name in self.folders.reserve_unread():
            self._put(self.spark.createDataFrame([], LOG_SCHEMA), name)
            self.folders.give_back(name)

"""The price stream: topic messages to scored, deduplicated rows in the serving table.

Each micro-batch is decoded on the executors, split into kept messages and the
rest, scored with the price model as a whole batch, and merged into the serving
table under the writer and the batch id. Progress is recorded in a checkpoint, so a restarted
query resumes after the last committed batch. The writer of a stream is named in its
checkpoint and each backfill is a writer of its own, so a batch that runs again after a failure leaves the same result.
"""

import json
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listingflow.operators.messages import EMPTY, KEPT, MALFORMED, NO_KEY, decode_payload, repaired_payload
from listingflow.operators.pricing import score_prices
from listingflow.schemas import CURATED_COLUMNS
from listingflow.sources.files import path_exists
from listingflow.sources.scratch import materialize
from listingflow.sources.serving_table import ServingTable, upsert_to_index
from listingflow.sources.topic import read_topic, read_topic_stream


def classify_records(records: DataFrame) -> DataFrame:
    """Decode topic records: ``partition, offset, timestamp, value, status, msg``."""
    return decode_payload(records.select("partition", "offset", "timestamp", "value"))


def kept_rows(classified: DataFrame) -> DataFrame:
    """Kept messages as curated columns plus their position on the topic."""
    return (classified.where(F.col("status") == KEPT)
            .select("partition", "offset", "timestamp",
                    *[F.col(f"msg.{c}").alias(c) for c in CURATED_COLUMNS]))


def set_aside_rows(classified: DataFrame) -> DataFrame:
    """Malformed and keyless messages with the reason and raw payload text."""
    return (classified.where(F.col("status").isin(MALFORMED, NO_KEY))
            .select("partition", "offset", "timestamp", F.col("status").alias("reason"),
                    F.col("value").cast("string").alias("value")))


def write_batch(classified: DataFrame, batch_id: int, table: ServingTable, model,
                quarantine_path: str | None = None, index=None, writer: str = "upsert") -> None:
    """Score the kept messages of one batch into the table; set the rest aside.

    With ``index`` (a connector endpoint), the batch is also upserted into that
    external index, one document per review code.
    """
    several_sinks = index is not None or bool(quarantine_path)
    if several_sinks:
        classified = classified.persist()
    try:
        scored = score_prices(kept_rows(classified), model)
        table.upsert(scored, batch_id, writer)
        if index is not None:
            upsert_to_index(scored, index)
        if quarantine_path:
            (set_aside_rows(classified)
             .withColumn("writer", F.lit(writer)).withColumn("batch", F.lit(batch_id).cast("long"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("writer", "batch").parquet(quarantine_path))
    finally:
        if several_sinks:
            classified.unpersist()


def run_stream(stream: DataFrame, sink, checkpoint: str, available_now: bool = True,
               processing_time: str | None = None) -> StreamingQuery:
    """Hand each micro-batch of ``stream`` to ``sink(batch_df, batch_id)`` until stopped.

    Progress is recorded at ``checkpoint``; ``available_now`` processes what is
    available and stops, otherwise a batch starts every ``processing_time``.
    """
    writer = (stream.writeStream.outputMode("append").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "10 seconds")
    return writer.start()


def start_price_stream(spark: SparkSession, topic, table: ServingTable, checkpoint: str, model,
                       quarantine_path: str | None = None, available_now: bool = True,
                       processing_time: str | None = None,
                       max_files_per_trigger: int | None = None, index=None,
                       starting: str = "earliest", since: datetime | None = None,
                       redelivery: str | None = None) -> StreamingQuery:
    """Start the price stream from ``topic`` into ``table`` (checkpointed at ``checkpoint``).

    ``available_now`` processes what is on the topic and stops; otherwise the query
    runs until stopped, triggered every ``processing_time``. ``starting`` is where a new
    checkpoint begins on a Kafka topic. With ``since``, a new checkpoint begins in each
    partition at the lowest offset whose timestamp is at or after that time, on any topic;
    a restarted query goes on from its checkpoint. With ``redelivery`` (a time such as ``"1 hour"``), a
    record that arrives again within that time is dropped before it is decoded and scored. The stream then
    remembers the positions of what arrived in that time. Later copies change nothing either.
    """
    table.create()
    records = read_topic_stream(spark, topic, starting, max_files_per_trigger, since, f"{checkpoint.rstrip('/')}-starts")
    classified = classify_records(records if redelivery is None else first_deliveries(records, redelivery))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, table, model, quarantine_path, index, _stream_id(spark, checkpoint))

    return run_stream(classified, sink, checkpoint, available_now, processing_time)


def first_deliveries(records: DataFrame, within: str) -> DataFrame:
    """The stream without records whose partition and offset arrived before, ``within`` a time.

    The watermark follows the time of arrival, not that of the message, so late messages are never dropped.
    """
    return (records.withColumn("_arrived", F.current_timestamp()).withWatermark("_arrived", within)
            .dropDuplicatesWithinWatermark(["partition", "offset"]).drop("_arrived"))


def _stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The identifier that Spark gives a stream when its checkpoint is new, and keeps there."""
    return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()["value"])["id"]


def backfill(spark: SparkSession, topic, table: ServingTable, model, batch_id: int = 0) -> None:
    """Score the whole topic in one batch run into the table (same rules as the stream)."""
    table.create()
    write_batch(classify_records(read_topic(spark, topic)), batch_id, table, model,
                writer=f"backfill-{uuid.uuid4().hex}")


def quarantined(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The messages that a stream set aside at ``quarantine_path`` and that were not replayed since."""
    held = spark.read.parquet(quarantine_path)
    served = f"{quarantine_path.rstrip('/')}-replayed"
    if not path_exists(spark, served):
        return held
    return held.join(spark.read.parquet(served), ["partition", "offset"], "left_anti")


def replay_quarantined(spark: SparkSession, quarantine_path: str, table: ServingTable, model) -> None:
    """Repair the quarantined messages that sent numbers as text, and serve those that are now well-formed.

    They keep their time and place on the topic, so values from newer messages stay. What cannot be repaired stays
    in quarantine. A run that fails before it has noted what it served serves the same messages again,
    which changes nothing.
    """
    repaired = quarantined(spark, quarantine_path).withColumn("value", repaired_payload())
    rows = materialize(kept_rows(classify_records(repaired)), "repaired-messages")
    table.upsert(score_prices(rows, model), 0, f"replay-{uuid.uuid4().hex}")
    rows.select("partition", "offset").distinct().write.mode("append").parquet(f"{quarantine_path.rstrip('/')}-replayed")


def start_message_counts(spark: SparkSession, topic, log_path: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream the topic and log, per batch, each record's position, outcome and review code."""
    classified = classify_records(read_topic_stream(spark, topic, max_files_per_trigger=max_files_per_trigger))
    logged = classified.select("partition", "offset", "status",
                               F.when(F.col("status") == KEPT, F.col("msg.review_id_indexed")).alias("code"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(log_path))

    return run_stream(logged, sink, checkpoint)


def message_counts(logged: DataFrame) -> DataFrame:
    """Records, distinct messages, outcomes and distinct kept review codes from the log."""
    # Copies of a record have the same outcome, so each position is first reduced to one row.
    messages = logged.groupBy("partition", "offset").agg(
        F.count("*").alias("records"), F.first("status").alias("status"), F.first("code").alias("code"))
    outcomes = [F.count_if(F.col("status") == status).alias(status) for status in (EMPTY, MALFORMED, NO_KEY, KEPT)]
    return messages.agg(F.coalesce(F.sum("records"), F.lit(0)).alias("records"), F.count("*").alias("messages"),
                        *outcomes, F.count_distinct("code").alias("review_codes"))

"""Jobs that fill the serving table from the topic: stream, backfill, counts, publish-and-consume."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listingflow.operators.pricing import StubPriceModel, fit_price_model, load_model, save_model
from listingflow.plans.publish import publish_listings
from listingflow.plans.serving import drift
from listingflow.schemas import CURATED_SCHEMA, SCORED_COLUMNS
from listingflow.sources.collection import read_collection
from listingflow.sources.scratch import new_location
from listingflow.sources.serving_table import ServingTable
from listingflow.sources.tables import read_table, table_path
from listingflow.streaming.daily_prices import daily_category_prices, start_daily_prices
from listingflow.streaming.price_stream import (
    backfill, message_counts, replay_quarantined, start_message_counts, start_price_stream,
)

TOPIC = "topic_messages"
DOCS = "catalog_docs"
#: Where the stream starts when only recent messages are to be served.
STREAM_START = datetime(2026, 3, 16, tzinfo=timezone.utc)


def scored_rows(table: ServingTable) -> DataFrame:
    """The resolved serving table with 32-bit review codes, as decoded from messages."""
    return table.read().select(*[F.col(c).cast("int").alias(c) if c == "review_id_indexed" else F.col(c)
                                 for c in SCORED_COLUMNS])


def run_price_stream(spark: SparkSession, topic, model, max_files_per_trigger: int | None = None,
                     since: datetime | None = None) -> ServingTable:
    """Run the price stream over ``topic``, from its beginning or ``since``, into a fresh serving table."""
    table = ServingTable(spark, new_location(spark, "serving"))
    query = start_price_stream(spark, topic, table, new_location(spark, "stream-checkpoint"), model,
                               quarantine_path=new_location(spark, "quarantine"),
                               max_files_per_trigger=max_files_per_trigger, since=since)
    query.awaitTermination()
    return table


def price_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic through the stub model into an empty serving table."""
    return scored_rows(run_price_stream(spark, table_path(tables_dir, TOPIC), StubPriceModel()))


def price_stream_from_time_job(spark: SparkSession, tables_dir: str, since: datetime = STREAM_START) -> DataFrame:
    """Stream the topic from a chosen time on through the stub model into an empty serving table."""
    return scored_rows(run_price_stream(spark, table_path(tables_dir, TOPIC), StubPriceModel(), since=since))


def price_batch_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the whole topic in one batch run into an empty serving table."""
    table = ServingTable(spark, new_location(spark, "serving"))
    backfill(spark, table_path(tables_dir, TOPIC), table, StubPriceModel())
    return scored_rows(table)


def stream_message_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, messages and outcomes over the whole topic read as a stream."""
    log_path = new_location(spark, "message-log")
    query = start_message_counts(spark, table_path(tables_dir, TOPIC), log_path,
                                 new_location(spark, "stream-checkpoint"))
    query.awaitTermination()
    return message_counts(spark.read.parquet(log_path))


def stream_publish_consume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the stored documents to one empty topic partition in ``_id`` order and stream them."""
    topic = new_location(spark, "topic")
    publish_listings(read_table(spark, tables_dir, DOCS), topic, partitions=1, order_col="_id")
    return scored_rows(run_price_stream(spark, topic, StubPriceModel()))


def price_stream_trained_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a forest on the stored documents, save and reload it, and stream the topic with it."""
    path = new_location(spark, "price-model")
    save_model(fit_price_model(read_table(spark, tables_dir, DOCS)), path)
    return scored_rows(run_price_stream(spark, table_path(tables_dir, TOPIC), load_model(path)))


def replay_quarantined_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into an empty serving table, then repair and serve the messages that were set aside."""
    table, quarantine = ServingTable(spark, new_location(spark, "serving")), new_location(spark, "quarantine")
    start_price_stream(spark, table_path(tables_dir, TOPIC), table, new_location(spark, "stream-checkpoint"),
                       StubPriceModel(), quarantine_path=quarantine).awaitTermination()
    replay_quarantined(spark, quarantine, table, StubPriceModel())
    return scored_rows(table)


def daily_category_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, mean list price and mean predicted price per day and top-level category, from the streamed topic."""
    log_path = new_location(spark, "daily-prices")
    start_daily_prices(spark, table_path(tables_dir, TOPIC), log_path, new_location(spark, "stream-checkpoint"),
                       StubPriceModel()).awaitTermination()
    return daily_category_prices(spark.read.parquet(log_path))


def serving_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review codes that are missing, outdated or orphaned in the serving table."""
    schema = StructType([read_table(spark, tables_dir, DOCS).schema["_id"], *CURATED_SCHEMA])
    docs = read_collection(spark, table_path(tables_dir, DOCS), schema)
    return drift(docs, read_table(spark, tables_dir, "serving_docs"), StubPriceModel())

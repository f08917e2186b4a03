"""Jobs over the message topic (``topic_messages``) and publishing of the stored catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.operators import messages
from listingflow.plans.publish import publish_listings
from listingflow.schemas import CURATED_COLUMNS
from listingflow.sources.scratch import new_location
from listingflow.sources.tables import read_table
from listingflow.sources.topic import read_topic

TOPIC = "topic_messages"
DOCS = "catalog_docs"


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TOPIC)


def decode_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept messages as typed curated rows with their partition, offset and timestamp."""
    return messages.decoded_messages(_topic(spark, tables_dir))


def quarantine_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed and keyless messages, written to a quarantine table and read back."""
    bad = messages.quarantined_messages(_topic(spark, tables_dir))
    path = new_location(spark, "quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def topic_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per (partition, offset), bytes untouched."""
    return messages.distinct_records(_topic(spark, tables_dir))


def late_message_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late records and the largest lateness per topic partition."""
    return messages.late_records_report(_topic(spark, tables_dir))


def publish_listings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every stored document to a fresh topic; return the published key and value text."""
    topic = new_location(spark, "topic")
    publish_listings(read_table(spark, tables_dir, DOCS), topic)
    return read_topic(spark, topic).select(F.col("key").cast("string").alias("key"),
                                           F.col("value").cast("string").alias("value"))


def publish_roundtrip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the stored documents to an empty topic and decode every published message."""
    topic = new_location(spark, "topic")
    publish_listings(read_table(spark, tables_dir, DOCS), topic)
    decoded = messages.decode_payload(read_topic(spark, topic), strict=False)
    return decoded.select(*[F.col(f"msg.{c}").alias(c) for c in CURATED_COLUMNS])

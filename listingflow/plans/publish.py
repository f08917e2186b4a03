"""Publish: every stored curated document becomes one keyed JSON message on the topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.operators.cleaning import conformed_columns
from listingflow.operators.messages import encode_messages
from listingflow.schemas import CURATED_SCHEMA
from listingflow.sources.topic import publish_topic


def listing_messages(docs: DataFrame, order_col: str | None = None) -> DataFrame:
    """``(key, value)`` per document, conformed to the curated schema first.

    With ``order_col`` (such as a document ``_id``) that column is carried along as
    ``_order`` so a publish can number offsets in its order.
    """
    extra = [F.col(order_col).alias("_order")] if order_col else []
    curated = docs.select(*conformed_columns(docs, CURATED_SCHEMA), *extra)
    return encode_messages(curated, keep=["_order"] if order_col else [])


def publish_listings(docs: DataFrame, endpoint, partitions: int = 8, order_col: str | None = None) -> None:
    """Append one message per document to the topic (one batch job, not one per row)."""
    messages = listing_messages(docs, order_col)
    order = [F.col("_order").asc()] if order_col else None
    publish_topic(messages, endpoint, partitions, order_by=order)

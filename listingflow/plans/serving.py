"""Ways to compare the serving table with the stored reviews, to catch up on what it lacks, and to fill it anew.

Catching up and filling go through the topic and the checkpointed price stream, as live messages do.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.operators.pricing import score_prices
from listingflow.plans.ingest import raw_ids
from listingflow.plans.listing_jobs import ingest_to_collection
from listingflow.plans.publish import publish_listings
from listingflow.schemas import SERVING_COLUMNS, SERVING_KEY
from listingflow.sources.serving_table import ServingTable
from listingflow.streaming.price_stream import start_price_stream


def catch_up(spark: SparkSession, docs: DataFrame, topic, table: ServingTable, checkpoint: str, model,
             order_col: str = "_id") -> None:
    """Publish and serve the documents whose review code ``table`` lacks, in the order of ``order_col``.

    Rows served before stay as they are. Documents without a code are never served. Once all
    codes are served, running it again publishes nothing. A run that fails between publishing
    and serving publishes the same documents again, which leaves the same rows.
    """
    served = table.read().select(F.col(SERVING_KEY).alias("served"))
    missing = docs.where(F.col(SERVING_KEY).isNotNull()).join(served, F.col(SERVING_KEY) == F.col("served"), "left_anti")
    publish_listings(missing, topic, partitions=1, order_col=order_col)
    start_price_stream(spark, topic, table, checkpoint, model).awaitTermination()


def refill(spark: SparkSession, raw: DataFrame, collection, dictionaries_path: str, topic, table: ServingTable,
           checkpoint: str, model) -> DataFrame:
    """Ingest raw listings, empty ``table`` and serve them in it; returns its rows with their raw ids.

    A new ingest gives new codes, so rows served under the old ones must go first. ``topic`` and
    ``checkpoint`` must be new as well, or old messages would come back.
    """
    docs = ingest_to_collection(spark, raw, collection, dictionaries_path)
    table.purge()
    publish_listings(docs, topic)
    start_price_stream(spark, topic, table, checkpoint, model).awaitTermination()
    return with_raw_ids(table.read(), spark.read.parquet(dictionaries_path))


def with_raw_ids(served: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Serving rows, one for each review code, with the product, user and review ids that their codes stand for."""
    ids = raw_ids(served, dictionaries).select(SERVING_KEY, "product_id", "user_id", "review_id")
    return served.join(ids, SERVING_KEY, "left").select(*SERVING_COLUMNS, "product_id", "user_id", "review_id")


def drift(docs: DataFrame, served: DataFrame, model, order_col: str = "_id") -> DataFrame:
    """Review codes whose served row is not what publishing ``docs`` in the order of ``order_col`` would leave.

    Returns the code, ``status`` and ``outdated_columns``: ``missing`` codes are stored but not served,
    ``orphaned`` ones served but not stored, and ``outdated`` ones differ in the columns listed. A stored null
    never counts, as it would not replace a served value.
    """
    values = sorted(c for c in SERVING_COLUMNS if c != SERVING_KEY)
    stored = score_prices(docs.where(F.col(SERVING_KEY).isNotNull()), model)
    expected = stored.groupBy(F.col(SERVING_KEY).cast("long").alias(SERVING_KEY)).agg(F.struct(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order_col))).alias(c) for c in values]).alias("expected"))
    both = expected.join(served.select(SERVING_KEY, F.struct(*values).alias("served")), SERVING_KEY, "full_outer")
    outdated = F.array_compact(F.array(*[
        F.when(F.col("expected")[c].isNotNull() & ~F.col("expected")[c].eqNullSafe(F.col("served")[c]), F.lit(c)) for c in values]))
    one_side = F.when(F.col("served").isNull(), "missing").when(F.col("expected").isNull(), "orphaned")
    return both.select(
        SERVING_KEY, F.coalesce(one_side, F.lit("outdated")).alias("status"),
        F.when(one_side.isNull(), outdated).otherwise(F.array().cast("array<string>")).alias("outdated_columns"),
    ).where("status <> 'outdated' or size(outdated_columns) > 0")

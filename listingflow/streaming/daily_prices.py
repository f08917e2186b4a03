"""Listed and predicted prices by day and category, kept up to date from the message topic.

A stream decodes and prices each message and logs a few values of it, by batch. The table is the log's summary when
read. Redelivered records and repeated batches are the same rows again, so they count once. Late messages
count on their own day, however late they are: a windowed aggregate with a watermark would drop them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listingflow.operators.pricing import score_prices
from listingflow.sources.topic import read_topic_stream
from listingflow.streaming.price_stream import classify_records, kept_rows, run_stream


def start_daily_prices(spark: SparkSession, topic, log_path: str, checkpoint: str, model,
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Log the day, the top-level category and the prices of each kept message with a category at ``log_path``."""
    kept = kept_rows(classify_records(read_topic_stream(spark, topic)))

    def sink(batch: DataFrame, batch_id: int) -> None:
        (score_prices(batch, model).where(F.get("category_list", F.lit(0)).isNotNull())
         .select("partition", "offset", F.to_date(F.to_utc_timestamp("timestamp", F.current_timezone())).alias("day"),
                 F.get("category_list", F.lit(0)).alias("category"), "actual_price", "optimized_price",
                 F.lit(batch_id).cast("long").alias("batch"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(log_path))

    return run_stream(kept, sink, checkpoint, available_now, processing_time)


def daily_category_prices(logged: DataFrame) -> DataFrame:
    """``day``, ``category``, ``messages``, ``avg_actual`` and ``avg_optimized`` from the log."""
    # Copies of a record are equal, so any of them serves.
    messages = logged.dropDuplicates(["partition", "offset"])
    return messages.groupBy("day", "category").agg(
        F.count("*").alias("messages"), F.avg("actual_price").alias("avg_actual"), F.avg("optimized_price").alias("avg_optimized"))

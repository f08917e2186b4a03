"""Jobs over the raw listing export (``listing_rows``): parsing, cleaning and ingest.

Each job takes the session and the folder that holds the tables, and returns a
DataFrame. Jobs whose work ends in a sink (a quarantine table, the curated
collection) write it below the session's shared checkpoint folder and return what
reads back.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.functions.parsing import parse_count, parse_decimal, split_category
from listingflow.operators import cleaning
from listingflow.operators.bundles import mismatched_bundles, split_bundles
from listingflow.plans.ingest import decode_ids, ingest_listings, uncoded_ids
from listingflow.sources.collection import read_collection, write_collection
from listingflow.sources.scratch import new_location
from listingflow.sources.tables import read_table

LISTINGS = "listing_rows"
log = logging.getLogger("listingflow")


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LISTINGS)


def _distinct_texts(df: DataFrame, cols) -> DataFrame:
    texts = None
    for c in cols:
        one = df.select(F.col(c).alias("raw"))
        texts = one if texts is None else texts.unionByName(one)
    return texts.distinct()


def parse_price_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct price text (discounted or actual) with its parsed float."""
    texts = _distinct_texts(_listings(spark, tables_dir), ["discounted_price", "actual_price"])
    return texts.select("raw", parse_decimal("raw").alias("value"))


def parse_percent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct discount text with its parsed float (``64%`` is 64.0)."""
    texts = _distinct_texts(_listings(spark, tables_dir), ["discount_percentage"])
    return texts.select("raw", parse_decimal("raw").alias("value"))


def parse_rating_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct rating text with its parsed float."""
    texts = _distinct_texts(_listings(spark, tables_dir), ["rating"])
    return texts.select("raw", parse_decimal("raw").alias("value"))


def parse_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct rating-count text with its parsed integer."""
    texts = _distinct_texts(_listings(spark, tables_dir), ["rating_count"])
    return texts.select("raw", parse_count("raw").alias("value"))


def split_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct category path with its list of segments."""
    texts = _listings(spark, tables_dir).select("category").distinct()
    return texts.select("category", split_category("category").alias("category_list"))


def listing_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, blanks and unparseable values per raw column."""
    return cleaning.quality_report(_listings(spark, tables_dir))


# The spot check the catalogue team runs on a raw export.
SPOT_CHECK = {"discount_percentage": "49%", "rating_count": "7,429"}


def filter_listings_job(spark: SparkSession, tables_dir: str, conditions: dict | None = None) -> DataFrame:
    """Raw rows equal to every condition's text (default: the spot check)."""
    conditions = SPOT_CHECK if conditions is None else conditions
    return cleaning.filter_equals(_listings(spark, tables_dir), conditions)


def complete_listings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed rows with every non-link field present, repeats kept."""
    return cleaning.complete_listings(_listings(spark, tables_dir))


def rejected_listings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the completeness check drops, written to a quarantine table and read back."""
    rejected = cleaning.rejected_listings(_listings(spark, tables_dir))
    path = new_location(spark, "rejected-listings")
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def dedup_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One complete parsed row per review id cell."""
    return cleaning.dedup_reviews(cleaning.complete_listings(_listings(spark, tables_dir)))


def ingest_stage_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, complete and kept."""
    return cleaning.stage_counts(_listings(spark, tables_dir))


def id_dictionaries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product, user and review dictionaries of one ingest run."""
    return ingest_listings(_listings(spark, tables_dir)).dictionaries


def uncoded_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ids that one ingest run's dictionaries cannot encode, as no row with them was kept."""
    raw = _listings(spark, tables_dir)
    return uncoded_ids(raw, ingest_listings(raw).dictionaries)


def split_review_bundles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single reviews from bundled rows; rows whose bundles do not match go to a table of their own."""
    raw = _listings(spark, tables_dir)
    mismatched_bundles(raw).write.parquet(new_location(spark, "mismatched-bundles"))
    return split_bundles(raw)


def ingest_to_collection(spark: SparkSession, raw: DataFrame, endpoint, dictionaries_path: str | None = None) -> DataFrame:
    """Ingest raw rows, report the stage counts, overwrite the collection and read it back.

    The id dictionaries are saved at ``dictionaries_path``, where a later session finds
    them to decode the collection or to keep its codes in the next ingest.
    """
    result = ingest_listings(raw)
    report_stage_counts(result)
    if dictionaries_path:
        result.dictionaries.write.mode("overwrite").parquet(dictionaries_path)
    write_collection(result.curated, endpoint)
    return read_collection(spark, endpoint)


def report_stage_counts(result) -> dict:
    """Log (and return) rows read, complete and kept for one ingest run."""
    counts = result.counts.first().asDict()
    log.info("ingest: %(rows_read)d rows read, %(rows_complete)d complete, %(rows_kept)d kept", counts)
    return counts


def ingest_listings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ingest, written to a fresh curated collection and read back."""
    endpoint = new_location(spark, "curated-collection")
    return ingest_to_collection(spark, _listings(spark, tables_dir), endpoint, f"{endpoint}-dictionaries")


def decode_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored curated rows with their raw ids restored from the dictionaries saved with them."""
    endpoint = new_location(spark, "curated-collection")
    docs = ingest_to_collection(spark, _listings(spark, tables_dir), endpoint, f"{endpoint}-dictionaries")
    return decode_ids(docs, spark.read.parquet(f"{endpoint}-dictionaries"))


def reingest_with_saved_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the listings, save the dictionaries, and ingest again reusing them.

    The second run keeps every saved code, so its curated rows equal the first run's;
    on a newer export, only ids it has not seen before would get new codes.
    """
    raw = _listings(spark, tables_dir)
    first = ingest_listings(raw)
    saved_path = new_location(spark, "dictionaries")
    first.dictionaries.write.parquet(saved_path)
    return ingest_listings(raw, saved=spark.read.parquet(saved_path)).curated

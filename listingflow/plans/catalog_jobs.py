"""Jobs over the stored catalogue (``catalog_docs``) and the serving snapshot (``serving_docs``)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.operators import reports
from listingflow.sources.collection import read_collection
from listingflow.sources.tables import read_table, table_path

DOCS = "catalog_docs"
SERVING = "serving_docs"


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DOCS)


def read_collection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole stored collection under the curated schema."""
    return read_collection(spark, table_path(tables_dir, DOCS))


def category_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents, products, mean rating and mean discount per top-level category."""
    return reports.category_summary(_docs(spark, tables_dir))


def category_level_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per category name at each level of the category path."""
    return reports.category_level_counts(_docs(spark, tables_dir))


def product_review_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: documents, distinct reviews and reviewers, rating and price range."""
    return reports.product_review_counts(_docs(spark, tables_dir))


def top_discounted_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 products with the highest mean discount, ranked."""
    return reports.top_discounted_products(_docs(spark, tables_dir), k=20)


def user_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reviewer: documents, distinct products and mean rating given."""
    return reports.user_activity(_docs(spark, tables_dir))


def rating_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per rating rounded to one decimal (null ratings in one bucket)."""
    return reports.rating_histogram(_docs(spark, tables_dir))


def review_code_collisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review codes held by several documents, which a keyed upsert would merge."""
    return reports.review_code_collisions(_docs(spark, tables_dir))


def approx_distinct_reviewers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: exact documents and an estimate of distinct reviewers (HyperLogLog++)."""
    return reports.approx_distinct_reviewers(_docs(spark, tables_dir))


def approx_price_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per top-level category: approximate median, 90th and 99th percentile list price."""
    return reports.approx_price_quantiles(_docs(spark, tables_dir))


def price_gap_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product in the serving table: list price against predicted price."""
    return reports.price_gap_report(read_table(spark, tables_dir, SERVING))


def serving_preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 serving rows with the smallest review codes: the three codes and the rating."""
    cols = ["review_id_indexed", "product_id_indexed", "user_id_indexed", "rating"]
    return reports.preview(read_table(spark, tables_dir, SERVING), cols, 20,
                           order_by=[F.col("review_id_indexed").asc()])

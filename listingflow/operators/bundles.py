"""Listing rows bundle several reviews in comma-joined cells; here they become single reviews.

Entry n of ``review_id`` belongs to entry n of ``user_id``. Entries are the exact text between
commas. A row whose two cells differ in their number of entries cannot be matched and is set aside
whole; so is one without either cell.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _entries(cell: str) -> Column:
    return F.split(cell, ",")


def _matched() -> Column:
    return F.coalesce(F.size(_entries("review_id")) == F.size(_entries("user_id")), F.lit(False)) & F.col("review_id").isNotNull()


def mismatched_bundles(raw: DataFrame) -> DataFrame:
    """The rows whose reviews and reviewers cannot be matched, unchanged."""
    return raw.where(~_matched())


def split_bundles(raw: DataFrame) -> DataFrame:
    """One row per product, review and reviewer: ``product_id``, ``review_id``, ``user_id``, ``user_name``.

    Positions with an empty review or reviewer give no row. The name is the smallest that
    any row gives; names count only where a row has one for each review.
    """
    names = F.when(F.size(_entries("user_name")) == F.size(_entries("review_id")), _entries("user_name"))
    single = raw.where(_matched()).select("product_id", names.alias("names"), F.posexplode(
        F.arrays_zip(_entries("review_id").alias("review_id"), _entries("user_id").alias("user_id"))).alias("at", "entry"))
    return (single.select("product_id", "entry.review_id", "entry.user_id", F.get("names", F.col("at")).alias("user_name"))
            .where("review_id <> '' and user_id <> ''")
            .groupBy("product_id", "review_id", "user_id").agg(F.min("user_name").alias("user_name")))

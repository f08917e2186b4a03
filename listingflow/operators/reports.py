"""Reports over stored catalogue documents and the serving table.

All of them are grouped aggregates that Spark computes in two phases (partial
aggregation before the shuffle), so a product or category holding a large share
of the documents is combined on every executor before it is exchanged. Distinct
counts are rewritten by the optimizer into a de-duplicating aggregate followed by
a partial count, which keeps that property.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _top_category() -> F.Column:
    return F.element_at(F.col("category_list"), 1)


def _has_category() -> F.Column:
    return F.col("category_list").isNotNull() & (F.size("category_list") > 0)


def _mean(c: str) -> F.Column:
    return F.avg(F.col(c).cast("double"))


def category_summary(docs: DataFrame) -> DataFrame:
    """Per top-level category: documents, distinct products, mean rating and mean discount."""
    return (docs.where(_has_category())
            .groupBy(_top_category().alias("category"))
            .agg(F.count(F.lit(1)).alias("docs"),
                 F.count_distinct("product_id_indexed").alias("products"),
                 _mean("rating").alias("avg_rating"),
                 _mean("discount_percentage").alias("avg_discount")))


def category_level_counts(docs: DataFrame) -> DataFrame:
    """Documents per (level, category name) over every position of the category path."""
    return (docs.select(F.posexplode("category_list").alias("pos", "name"))
            .groupBy((F.col("pos") + 1).cast("int").alias("level"), "name")
            .agg(F.count(F.lit(1)).alias("docs")))


def product_review_counts(docs: DataFrame) -> DataFrame:
    """Per product code: documents, distinct reviews and users, mean rating, price range."""
    return (docs.groupBy("product_id_indexed")
            .agg(F.count(F.lit(1)).alias("docs"),
                 F.count_distinct("review_id_indexed").alias("reviews"),
                 F.count_distinct("user_id_indexed").alias("users"),
                 _mean("rating").alias("avg_rating"),
                 F.min("actual_price").alias("min_price"),
                 F.max("actual_price").alias("max_price")))


def top_discounted_products(docs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with the highest mean discount, ties by product code; ranked 1..k."""
    per_product = (docs.where(F.col("discount_percentage").isNotNull())
                   .groupBy("product_id_indexed")
                   .agg(_mean("discount_percentage").alias("avg_discount"),
                        F.count(F.lit(1)).alias("docs")))
    order = [F.col("avg_discount").desc(), F.col("product_id_indexed").asc()]
    top = per_product.orderBy(*order).limit(k)
    # The window runs over at most k rows.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def user_activity(docs: DataFrame) -> DataFrame:
    """Per reviewer code: documents, distinct products and mean rating given."""
    return (docs.where(F.col("user_id_indexed").isNotNull())
            .groupBy("user_id_indexed")
            .agg(F.count(F.lit(1)).alias("docs"),
                 F.count_distinct("product_id_indexed").alias("products"),
                 _mean("rating").alias("avg_rating")))


def rating_histogram(docs: DataFrame) -> DataFrame:
    """Documents per rating rounded half up to one decimal; null ratings form one bucket."""
    return (docs.groupBy(F.round(F.col("rating").cast("double"), 1).alias("rating_bucket"))
            .agg(F.count(F.lit(1)).alias("docs")))


def review_code_collisions(docs: DataFrame) -> DataFrame:
    """Review codes held by two or more documents, which a keyed upsert would merge."""
    return (docs.where(F.col("review_id_indexed").isNotNull())
            .groupBy("review_id_indexed")
            .agg(F.count(F.lit(1)).alias("docs"),
                 F.count_distinct("product_id_indexed").alias("products"),
                 F.count_distinct("user_id_indexed").alias("users"))
            .where(F.col("docs") >= 2))


def approx_distinct_reviewers(docs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per product: exact documents and a HyperLogLog estimate of distinct user codes.

    ``rsd`` is the relative standard deviation of the estimate. A sketch lists its
    values while they are few and has a fixed size after that, so products with few
    reviewers take little memory and popular ones no more than a bound.
    """
    bits = math.ceil(2 * math.log2(1.04 / rsd))
    return (docs.groupBy("product_id_indexed")
            .agg(F.count(F.lit(1)).alias("docs"),
                 F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_id_indexed", bits)), F.lit(0)).alias("reviewers")))


def approx_price_quantiles(docs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per top-level category: documents and approximate p50, p90, p99 of the list price.

    Uses mergeable quantile summaries; the rank error is at most ``1 / accuracy``
    of the category's count, and every returned value is one of its prices.
    """
    q = F.percentile_approx(F.col("actual_price").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (docs.where(_has_category() & F.col("actual_price").isNotNull())
            .groupBy(_top_category().alias("category"))
            .agg(F.count(F.lit(1)).alias("docs"), q.alias("q"))
            .select("category", "docs",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def price_gap_report(serving: DataFrame) -> DataFrame:
    """Per product in the serving table: list price against predicted price, over priced rows."""
    priced = F.col("actual_price").isNotNull() & F.col("optimized_price").isNotNull()

    def over_priced(c):
        return F.avg(F.when(priced, c.cast("double")))

    return (serving.groupBy("product_id_indexed")
            .agg(F.count(F.lit(1)).alias("docs"),
                 F.count_if(priced).alias("priced"),
                 over_priced(F.col("actual_price")).alias("avg_actual"),
                 over_priced(F.col("optimized_price")).alias("avg_optimized"),
                 over_priced(F.col("actual_price").cast("double") - F.col("optimized_price").cast("double"))
                 .alias("avg_gap")))


def preview(df: DataFrame, cols, n: int = 20, order_by=None) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a top-n, not a full sort), limited to ``cols``."""
    out = df.select(*cols)
    if order_by:
        out = out.orderBy(*order_by)
    return out.limit(n)

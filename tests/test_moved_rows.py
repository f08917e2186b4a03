"""Whole rows, with their texts, are moved and stored no more often than needed."""

import pytest
from pyspark.sql import functions as F

from listingflow.operators.cleaning import complete_listings, dedup_reviews
from listingflow.operators.encoding import with_arrivals
from listingflow.plans.ingest import decode_ids, ingest_listings
from listingflow.schemas import RAW_COLUMNS
from listingflow.sources.files import names_in
from listingflow.sources.scratch import checkpoint_root


@pytest.fixture()
def raw(spark):
    """Made-up listings; copies of a review differ in their texts and, in every third one, in their users."""
    rows = []
    for n in range(60):
        for copy in range(3):
            user = f"u{(n + copy * 7) % 11}" if n % 3 == 0 else f"u{n % 11}"
            rows.append((f"name {n}", "₹10", "₹20", "50%", "4.1", "1,000", f"about {n % 5}", "someone", "title",
                         f"text {(copy * 5 + n) % 3}", "img", "link", f"p{n % 9}", user, f"r{n}", "A|B"))
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS)).repartition(4)


def test_survivors_have_their_own_users(spark, raw):
    result = ingest_listings(raw)
    want = dedup_reviews(complete_listings(raw)).select("review_id", "product_id", "user_id", "review_content")
    got = decode_ids(result.curated, result.dictionaries).select("review_id", "product_id", "user_id", "review_content")
    assert sorted(got.collect()) == sorted(want.collect())
    users = {r["value"]: r["rows"] for r in result.dictionaries.where("kind = 'user'").collect()}
    assert users == {r["user_id"]: r["n"] for r in want.groupBy("user_id").agg(F.count("*").alias("n")).collect()}


def test_ingest_stores_no_texts_on_its_way(spark, raw):
    folder = f"{checkpoint_root(spark)}/listingflow"
    before = set(names_in(spark, folder))
    ingest_listings(raw.where("user_id <> 'u1'"))
    made = set(names_in(spark, folder)) - before
    assert made and not [n for n in made if "review_content" in spark.read.parquet(f"{folder}/{n}").columns]


def test_arrivals_are_numbered_where_they_lie(spark):
    rows = spark.range(0, 1000, 1, 7).withColumn("kind", F.col("id") % 3)
    got = with_arrivals(rows, "kind", "place")
    assert all(r["place"] == r["id"] // 3 for r in got.collect())
    assert "rangepartitioning" not in got._jdf.queryExecution().executedPlan().toString()


def test_texts_move_once_to_receive_their_ids(spark, raw, scratch):
    result = ingest_listings(raw)
    result.curated.write.parquet(f"{scratch}/docs")
    result.dictionaries.write.parquet(f"{scratch}/codes")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with dictionaries that are too large to broadcast
    try:
        decoded = decode_ids(spark.read.parquet(f"{scratch}/docs"), spark.read.parquet(f"{scratch}/codes"))
        formatted = decoded._sc._jvm.PythonSQLUtils.explainString(decoded._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    shuffles = [part for part in formatted.split("\n\n") if ") Exchange" in part and "Input [" in part]
    assert sum("review_content" in part for part in shuffles) == 1


def test_whole_rows_are_not_shuffled(spark, raw):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with codes that are too many to broadcast
    try:
        curated = ingest_listings(raw).curated
        formatted = curated._sc._jvm.PythonSQLUtils.explainString(curated._jdf.queryExecution(), "formatted")
        assert curated.count() == 60
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    shuffles = [part for part in formatted.split("\n\n") if ") Exchange" in part and "Input [" in part]
    assert shuffles and not [part for part in shuffles if "review_content" in part]

import pytest
from pyspark.sql import functions as F

from listingflow.operators.bundles import mismatched_bundles, split_bundles
from listingflow.operators.encoding import apply_index
from listingflow.plans import listing_jobs, sql_text
from listingflow.plans.ingest import decode_ids, ingest_listings, uncoded_ids
from listingflow.sources.collection import read_collection
from tests.conftest import tables
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_single_reviews(spark, scale):
    assert_same(listing_jobs.split_review_bundles_job(spark, tables(scale)), sql_text("single_reviews"), tables(scale))


def test_bundles_that_do_not_match_are_set_aside(spark):
    # Made-up bundles: matched, one reviewer short, an empty entry, and no reviewers at all.
    rows = spark.createDataFrame(
        [("p", "r1,r2", "u1,u2", "Ann,Bo"), ("p", "r3,r4", "u1", "Ann"), ("p", "r5,", "u5,u6", "Cy"), ("p", "r6", None, None)],
        "product_id string, review_id string, user_id string, user_name string")
    assert {tuple(r) for r in split_bundles(rows).collect()} == {
        ("p", "r1", "u1", "Ann"), ("p", "r2", "u2", "Bo"), ("p", "r5", "u5", None)}
    assert {r.review_id for r in mismatched_bundles(rows).collect()} == {"r3,r4", "r6"}


def test_every_id_is_coded_or_listed(spark):
    raw = spark.read.parquet(tables("sf0.01") + "/listing_rows.parquet")
    dictionaries = ingest_listings(raw).dictionaries
    missing = uncoded_ids(raw, dictionaries)
    for kind in ("product", "user", "review"):
        known = {r.value for r in dictionaries.where(F.col("kind") == kind).collect()}
        listed = {r.value: r.rows for r in missing.where(F.col("kind") == kind).collect()}
        counts = {r[0]: r[1] for r in raw.groupBy(f"{kind}_id").count().collect()}
        assert not known & listed.keys()
        assert known | listed.keys() == counts.keys()
        assert all(counts[value] == rows for value, rows in listed.items())


def test_unknown_id_fails_unless_null_is_asked_for(spark):
    codes = spark.createDataFrame([("a", 0)], "value string, code int")
    rows = spark.createDataFrame([("a",), ("b",)], "id string")
    with pytest.raises(Exception, match="unseen value in id: b"):
        apply_index(rows, codes, "id", "code").collect()
    assert {tuple(r) for r in apply_index(rows, codes, "id", "code", "null").collect()} == {("a", 0), ("b", None)}


def test_saved_dictionaries_decode_the_collection_later(spark, scratch):
    raw = spark.read.parquet(tables("sf0.001") + "/listing_rows.parquet")
    listing_jobs.ingest_to_collection(spark, raw, f"{scratch}/docs", f"{scratch}/codes")
    decoded = decode_ids(read_collection(spark, f"{scratch}/docs"), spark.read.parquet(f"{scratch}/codes"))
    assert decoded.count() > 0
    assert decoded.where("product_id is null or user_id is null or review_id is null").count() == 0
    assert decoded.select("review_id").exceptAll(raw.select("review_id").distinct()).count() == 0

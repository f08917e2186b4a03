import pytest

from listingflow.plans import listing_jobs as jobs
from tests.conftest import tables

CASES = [
    (jobs.parse_price_job, "parsed_prices"),
    (jobs.parse_percent_job, "parsed_percents"),
    (jobs.parse_rating_job, "parsed_ratings"),
    (jobs.parse_count_job, "parsed_counts"),
    (jobs.split_category_job, "category_lists"),
    (jobs.listing_quality_job, "column_quality"),
    (jobs.filter_listings_job, "spot_check_rows"),
    (jobs.complete_listings_job, "complete_rows"),
    (jobs.rejected_listings_job, "rejected_rows"),
    (jobs.dedup_reviews_job, "review_survivors"),
    (jobs.ingest_stage_counts_job, "stage_counts"),
    (jobs.id_dictionaries_job, "id_dictionaries"),
    (jobs.ingest_listings_job, "curated_rows"),
    (jobs.decode_ids_job, "decoded_rows"),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_reports_stage_counts(spark, scale):
    from listingflow.plans.ingest import ingest_listings
    raw = spark.read.parquet(tables(scale) + "/listing_rows.parquet")
    got = ingest_listings(raw).counts.first().asDict()
    want = jobs.ingest_stage_counts_job(spark, tables(scale)).first().asDict()
    assert got == want

"""Catching up on unserved documents, and filling the serving table anew."""

from pyspark.sql import functions as F

from listingflow.operators.pricing import StubPriceModel
from listingflow.plans.listing_jobs import decode_ids_job
from listingflow.plans.serving import refill
from listingflow.plans.serving_jobs import stream_publish_consume_job
from listingflow.schemas import CURATED_COLUMNS, SERVING_KEY
from listingflow.sources.scratch import new_location
from listingflow.sources.serving_table import ServingTable
from listingflow.sources.tables import read_table
from tests.conftest import tables


def _same(a, b):
    assert a.columns == b.columns and not a.isEmpty()
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _served(spark, folder):
    table = ServingTable(spark, new_location(spark, "serving")).create()
    table.import_snapshot(read_table(spark, folder, "serving_docs").dropDuplicates([SERVING_KEY]))
    return table


def test_refilled_table_holds_the_new_listings_alone(spark):
    folder = tables("sf0.001")
    collection = new_location(spark, "collection")
    got = refill(spark, read_table(spark, folder, "listing_rows"), collection, f"{collection}-dictionaries",
                 new_location(spark, "topic"), _served(spark, folder), new_location(spark, "checkpoint"), StubPriceModel())
    want = decode_ids_job(spark, folder).withColumn(SERVING_KEY, F.col(SERVING_KEY).cast("long"))
    _same(got.select(*CURATED_COLUMNS, "product_id", "user_id", "review_id"), want)

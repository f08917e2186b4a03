import pytest
from pyspark.sql import functions as F

from listingflow.operators.pricing import StubPriceModel
from listingflow.plans import catalog_jobs, listing_jobs, messaging_jobs, serving_jobs, similarity_jobs
from listingflow.plans.ingest import ingest_listings
from listingflow.sources.serving_table import ServingTable
from listingflow.streaming.price_stream import classify_records, write_batch
from tests.conftest import tables


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_ignores_row_order_and_partitioning(spark):
    raw = spark.read.parquet(tables("odd") + "/listing_rows.parquet")
    base = ingest_listings(raw)
    shuffled = raw.withColumn("_k", F.rand(11)).repartition(7, "_k").sortWithinPartitions("_k").drop("_k")
    other = ingest_listings(shuffled, num_partitions=3)
    _same(base.curated, other.curated)
    _same(base.dictionaries, other.dictionaries)


def test_codes_are_dense(spark):
    d = listing_jobs.id_dictionaries_job(spark, tables("sf0.01"))
    stats = d.groupBy("kind").agg(F.min("code").alias("lo"), F.max("code").alias("hi"),
                                  F.count(F.lit(1)).alias("n"), F.countDistinct("code").alias("d"))
    for r in stats.collect():
        assert r.lo == 0 and r.hi == r.n - 1 and r.d == r.n, r.kind


def test_upsert_independent_of_batch_boundaries(spark, scratch):
    topic = spark.read.parquet(tables("odd") + "/topic_messages.parquet")
    whole = ServingTable(spark, scratch + "/one").create()
    write_batch(classify_records(topic), 0, whole, StubPriceModel())
    split = ServingTable(spark, scratch + "/many").create()
    slot = F.pmod(F.xxhash64("partition", "offset"), F.lit(3))
    for i in range(3):
        # Later batches carry earlier timestamps too: order comes from the messages, not batches.
        write_batch(classify_records(topic.where(slot == i)), 2 - i, split, StubPriceModel())
    _same(whole.read(), split.read())


PLANNED = [
    listing_jobs.ingest_stage_counts_job, listing_jobs.dedup_reviews_job, listing_jobs.listing_quality_job,
    catalog_jobs.product_review_counts_job, catalog_jobs.approx_price_quantiles_job,
    messaging_jobs.decode_messages_job, messaging_jobs.late_message_report_job,
    similarity_jobs.similar_products_job, similarity_jobs.similar_products_wide_job,
    similarity_jobs.similar_products_per_review_job, similarity_jobs.duplicate_descriptions_job,
    serving_jobs.price_batch_backfill_job,
]


@pytest.mark.parametrize("job", PLANNED, ids=[j.__name__ for j in PLANNED])
def test_plans_stay_in_the_jvm_without_pair_joins(spark, job):
    plan = job(spark, tables("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node

import datetime

import pytest
from pyspark.sql import functions as F

from listingflow.operators.messages import distinct_records
from listingflow.operators.pricing import StubPriceModel
from listingflow.plans import serving_jobs as jobs
from listingflow.plans import sql_text
from listingflow.schemas import SCORED_COLUMNS, SERVING_SCHEMA
from listingflow.sources.serving_table import ROW_SCHEMA, ServingTable
from listingflow.streaming.price_stream import start_price_stream, write_batch, classify_records
from tests.conftest import tables
from tests.oracle import assert_same, duck_rows
from tests.test_messaging_jobs import classify


def _stub(row):
    a = row["actual_price"] or 0.0
    r = row["rating"] or 0.0
    c = row["rating_count"] or 0
    d = row["discount_percentage"] or 0.0
    tree_a = 70000 if a > 50000 else (30000 if r > 3 else 20000)
    tree_b = 25000 if d > 35 else (50000 if c > 1000 else 40000)
    return (tree_a + tree_b) / 2.0


def expected_serving(tables_dir):
    """Brute force: decode every message, price it, keep each column's latest non-null value."""
    raw = duck_rows('SELECT DISTINCT "partition", "offset", "timestamp", value FROM topic_messages', tables_dir)[1]
    kept = []
    for part, off, ts, value in raw:
        status, row = classify(value)
        if status == "kept":
            row = dict(row, optimized_price=_stub(row))
            kept.append(((ts.replace(tzinfo=None), part, off), row))
    kept.sort(key=lambda x: x[0])
    table = {}
    for _, row in kept:
        cur = table.setdefault(row["review_id_indexed"], {c: None for c in SCORED_COLUMNS})
        for c in SCORED_COLUMNS:
            if row.get(c) is not None:
                cur[c] = row[c]
    return table


def _as_dict(rows):
    out = {}
    for r in rows:
        d = r.asDict()
        d = {k: tuple(v) if isinstance(v, list) else v for k, v in d.items()}
        out[d["review_id_indexed"]] = d
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_matches_brute_force(spark, scale):
    want = expected_serving(tables(scale))
    got = _as_dict(jobs.price_stream_job(spark, tables(scale)).collect())
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == want[k], k


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backfill_equals_stream(spark, scale):
    a = jobs.price_stream_job(spark, tables(scale))
    b = jobs.price_batch_backfill_job(spark, tables(scale))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_publish_consume_matches_sql(spark, scale):
    assert_same(jobs.stream_publish_consume_job(spark, tables(scale)),
                sql_text("serving_from_catalog"), tables(scale))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_message_counts_consistent(spark, scale):
    row = jobs.stream_message_counts_job(spark, tables(scale)).first()
    total = duck_rows("SELECT count(*), count(DISTINCT (\"partition\", \"offset\")) FROM topic_messages",
                      tables(scale))[1][0]
    assert (row.records, row.messages) == total
    assert row.messages == row.empty + row.malformed + row.no_key + row.kept
    assert row.review_codes == len(expected_serving(tables(scale)))


def _golden_batches(spark):
    t0 = datetime.datetime(2026, 3, 2, 0, 0, 0)
    rows = [(0, 0, 1, 4.0, "ok"), (0, 1, 2, 3.0, "poor"), (1, 2, 1, 4.5, None), (1, 3, 1, 5.0, None)]
    out = {}
    for batch, off, key, rating, title in rows:
        out.setdefault(batch, []).append((0, off, t0 + datetime.timedelta(seconds=off), key, rating, title))
    schema = "partition int, offset long, timestamp timestamp, review_id_indexed int, rating float, review_title string"
    return {b: spark.createDataFrame(r, schema) for b, r in out.items()}


def test_upsert_golden_and_replay(spark, scratch):
    table = ServingTable(spark, scratch + "/serving").create()
    batches = _golden_batches(spark)
    for b, df in batches.items():
        table.upsert(df, b)
    want = {(1, 5.0, "ok"), (2, 3.0, "poor")}
    got = {(r.review_id_indexed, r.rating, r.review_title) for r in table.read().collect()}
    assert got == want
    for b, df in batches.items():
        table.upsert(df, b)
    assert {(r.review_id_indexed, r.rating, r.review_title) for r in table.read().collect()} == want


def test_purge_keeps_schema(spark, scratch):
    table = ServingTable(spark, scratch + "/serving").create()
    table.import_snapshot(spark.read.parquet(tables("odd") + "/serving_docs.parquet"))
    assert table.read().count() > 0
    table.purge()
    after = table.read()
    assert after.count() == 0
    assert after.schema == SERVING_SCHEMA
    table.purge()
    assert table.read().count() == 0


def test_restart_and_replay_give_same_table(spark, scratch):
    src = spark.read.parquet(tables("sf0.01") + "/topic_messages.parquet")
    topic = scratch + "/topic"
    parts = src.withColumn("_slice", F.pmod(F.col("offset"), F.lit(4)))
    for i in range(2):
        parts.where(F.col("_slice") == i).drop("_slice").write.mode("append").parquet(topic)
    table = ServingTable(spark, scratch + "/serving")
    ckpt = scratch + "/ckpt"
    start_price_stream(spark, topic, table, ckpt, StubPriceModel(), max_files_per_trigger=1).awaitTermination()
    # Write the first half again as batch 0, as after a failure between write and commit.
    write_batch(classify_records(parts.where(F.col("_slice") == 0).drop("_slice")), 0, table, StubPriceModel())
    for i in range(2, 4):
        parts.where(F.col("_slice") == i).drop("_slice").write.mode("append").parquet(topic)
    start_price_stream(spark, topic, table, ckpt, StubPriceModel(), max_files_per_trigger=1).awaitTermination()
    got = jobs.scored_rows(table)
    want = jobs.price_stream_job(spark, tables("sf0.01"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_consumer_started_before_first_publish(spark, scratch):
    from listingflow.plans.publish import publish_listings
    topic = scratch + "/not-yet-published"
    table = ServingTable(spark, scratch + "/serving")
    ckpt = scratch + "/ckpt"
    start_price_stream(spark, topic, table, ckpt, StubPriceModel()).awaitTermination()
    assert table.read().count() == 0
    docs = spark.read.parquet(tables("odd") + "/catalog_docs.parquet")
    publish_listings(docs, topic, partitions=1, order_col="_id")
    start_price_stream(spark, topic, table, ckpt, StubPriceModel()).awaitTermination()
    want = docs.where("review_id_indexed is not null").select("review_id_indexed").distinct().count()
    assert table.read().count() == want


def test_batches_also_reach_an_external_index(spark, scratch):
    from listingflow.sources.collection import Endpoint
    # A Parquet folder stands in for the index connector here.
    index = Endpoint(path=scratch + "/index", format="parquet")
    topic = spark.read.parquet(tables("odd") + "/topic_messages.parquet")
    table = ServingTable(spark, scratch + "/serving").create()
    write_batch(classify_records(topic), 0, table, StubPriceModel(), index=index)
    written = spark.read.parquet(scratch + "/index")
    assert written.count() == written.select("review_id_indexed").distinct().count()
    assert written.exceptAll(table.read()).count() == 0 and table.read().exceptAll(written).count() == 0


def _batches(spark, table):
    """The batches that readers see, by their folders."""
    files = table.logged_rows().select("_metadata.file_path").distinct().collect()
    return sorted({"/".join(r["file_path"].split("/")[-3:-1]) for r in files})


def test_compaction_changes_no_result(spark, scratch):
    plain, compacted = (ServingTable(spark, f"{scratch}/{name}").create() for name in ("plain", "compacted"))
    batches = _golden_batches(spark)
    for table in (plain, compacted):
        table.import_snapshot(spark.read.parquet(tables("odd") + "/serving_docs.parquet"))
    # Latest messages first, so that each later batch is late; the first one is also written again.
    order = sorted(batches, reverse=True)
    for n in [*order, order[0]]:
        plain.upsert(batches[n], n)
        compacted.upsert(batches[n], n)
        compacted.compact()
        assert _batches(spark, compacted) == ["writer=compacted/batch=0"]
        assert plain.read().exceptAll(compacted.read()).isEmpty() and compacted.read().exceptAll(plain.read()).isEmpty()
    compacted.purge()
    assert compacted.read().isEmpty()
    assert spark.read.schema(ROW_SCHEMA).option("recursiveFileLookup", True).parquet(f"{scratch}/compacted").isEmpty()


def test_stream_from_a_time(spark, scratch):
    records = distinct_records(spark.read.parquet(tables("sf0.01") + "/topic_messages.parquet"))
    firsts = {r.partition: r.first for r in records.where(F.col("timestamp") >= F.lit(jobs.STREAM_START))
              .groupBy("partition").agg(F.min("offset").alias("first")).collect()}
    read = records.where(F.create_map(*[F.lit(x) for pair in firsts.items() for x in pair])[F.col("partition")] <= F.col("offset"))
    whole = ServingTable(spark, f"{scratch}/whole").create()
    write_batch(classify_records(read), 0, whole, StubPriceModel())
    got, want = jobs.price_stream_from_time_job(spark, tables("sf0.01")), jobs.scored_rows(whole)
    assert 0 < got.count() < jobs.price_batch_backfill_job(spark, tables("sf0.01")).count()
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()

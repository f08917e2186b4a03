"""Differences between stored and served reviews, repaired messages, daily prices, redelivery and index purges."""

import datetime
import json
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from listingflow.operators.messages import repaired_payload
from listingflow.operators.pricing import StubPriceModel
from listingflow.plans import serving_jobs as jobs
from listingflow.plans import sql_text
from listingflow.plans.serving import catch_up, drift
from listingflow.schemas import SCORED_COLUMNS
from listingflow.sources.collection import Endpoint
from listingflow.sources.serving_table import ServingTable, purge_index
from listingflow.sources.tables import read_table
from listingflow.streaming.price_stream import first_deliveries, quarantined, replay_quarantined, start_price_stream
from tests.conftest import tables
from tests.oracle import assert_same, duck_rows
from tests.test_messaging_jobs import classify
from tests.test_serving_jobs import _stub


def messages(scale):
    """Distinct records of the topic as (timestamp, partition, offset, value)."""
    rows = duck_rows('SELECT DISTINCT "timestamp", "partition", "offset", value FROM topic_messages', tables(scale))[1]
    return [(r[0].replace(tzinfo=None), *r[1:]) for r in rows]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_drift_matches_sql(spark, scale):
    assert_same(jobs.serving_drift_job(spark, tables(scale)), sql_text("serving_differences"), tables(scale))


def test_catching_up_leaves_nothing_missing(spark, scratch):
    docs, served = (read_table(spark, tables("sf0.001"), name) for name in ("catalog_docs", "serving_docs"))
    docs = docs.withColumns({"img_link": F.lit(None).cast("string"), "product_link": F.lit(None).cast("string")})
    before = drift(docs, served, StubPriceModel())
    table = ServingTable(spark, f"{scratch}/table").create()
    table.import_snapshot(served)
    catch_up(spark, docs, f"{scratch}/topic", table, f"{scratch}/checkpoint", StubPriceModel())
    after = drift(docs, table.read(), StubPriceModel())
    assert before.where("status = 'missing'").count() > 0
    assert sorted(map(str, after.collect())) == sorted(map(str, before.where("status <> 'missing'").collect()))


def repaired(value):
    """The same repair on the parsed object."""
    try:
        sent = json.loads(bytes(value or b""))
    except ValueError:
        return value
    if isinstance(sent, dict):
        for name in ("discounted_price", "actual_price", "discount_percentage", "rating", "rating_count"):
            if isinstance(sent.get(name), str):
                count = name == "rating_count"
                digits = re.sub("[^0-9]" if count else "[^0-9.]", "", sent[name])
                try:
                    sent[name] = int(digits) if count else float(digits)
                except ValueError:
                    sent[name] = None
                if count and (sent[name] or 0) >= 2**31:
                    sent[name] = None
    return json.dumps(sent).encode()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replayed_messages_fill_gaps_only(spark, scale):
    table = {}
    for *_, value in sorted(messages(scale), key=lambda r: r[:3]):
        status, row = classify(value)
        if status == "malformed":
            status, row = classify(repaired(value))
        if status == "kept":
            latest = table.setdefault(row["review_id_indexed"], dict.fromkeys(SCORED_COLUMNS))
            latest.update({c: v for c, v in dict(row, optimized_price=_stub(row)).items() if v is not None})
    got = {r["review_id_indexed"]: r.asDict() for r in jobs.replay_quarantined_job(spark, tables(scale)).collect()}
    assert got.keys() == table.keys()
    for code, row in table.items():
        assert {c: tuple(v) if isinstance(v, list) else v for c, v in got[code].items()} == row, code


def test_replaying_again_finds_only_what_cannot_be_repaired(spark, scratch):
    """Made-up payloads: two can be repaired."""
    payloads = ['{"review_id_indexed":1,"rating":"4.2 stars","review_title":"a \\"rating\\": \\"5\\" b"}', '{"review_id_indexed":2,"rating_count" : "none"}',
                '{"rating":"3"}', "{broken", '{"review_id_indexed":"x"}', '{"review_id_indexed":3,"rating":5}']
    rows = [(None, bytearray(p.encode()), "t", 0, n, datetime.datetime(2026, 3, 2), 0) for n, p in enumerate(payloads)]
    topic = read_table(spark, tables("sf0.001"), "topic_messages")
    spark.createDataFrame(rows, topic.schema).write.parquet(f"{scratch}/topic")
    table, held = ServingTable(spark, f"{scratch}/table"), f"{scratch}/quarantine"
    start_price_stream(spark, f"{scratch}/topic", table, f"{scratch}/checkpoint", StubPriceModel(), quarantine_path=held).awaitTermination()
    for _ in range(2):
        replay_quarantined(spark, held, table, StubPriceModel())
        assert {(r["review_id_indexed"], r["rating"] and round(r["rating"], 3), r["review_title"]) for r in table.read().collect()} == {
            (1, 4.2, 'a "rating": "5" b'), (2, None, None), (3, 5.0, None)}
        assert sorted(r["offset"] for r in quarantined(spark, held).collect()) == [2, 3, 4]


def test_long_text_in_a_numeric_field(spark):
    """A made-up payload with a very long text, of which half are escaped characters."""
    text = json.dumps({"rating": "\n4x" * 200_000})
    assert spark.createDataFrame([(text,)], "value string").select(repaired_payload()).first()[0] == '{"rating":1e999}'


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_prices_count_every_message_once(spark, scale):
    days = defaultdict(list)
    for timestamp, _, _, value in messages(scale):
        status, row = classify(value)
        if status == "kept" and row["category_list"] and row["category_list"][0] is not None:
            days[timestamp.date(), row["category_list"][0]].append((row["actual_price"], _stub(row)))
    got = {(r["day"], r["category"]): tuple(r)[2:] for r in jobs.daily_category_prices_job(spark, tables(scale)).collect()}
    assert got.keys() == days.keys()
    for key, prices in days.items():
        listed = [a for a, _ in prices if a is not None]
        mean = sum(listed) / len(listed) if listed else None
        assert got[key] == (len(prices), pytest.approx(mean), pytest.approx(sum(p for _, p in prices) / len(prices)))


def test_redelivered_records_are_dropped_before_scoring(spark, scratch):
    topic = read_table(spark, tables("sf0.001"), "topic_messages")
    for _ in range(2):  # everything arrives again, in a second batch; some messages are days late
        topic.coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
    stream = spark.readStream.schema(topic.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/topic")
    query = (first_deliveries(stream, "1 hour").writeStream.trigger(availableNow=True)
             .option("checkpointLocation", f"{scratch}/first").format("parquet").start(f"{scratch}/out"))
    query.awaitTermination()
    found = spark.read.parquet(f"{scratch}/out")
    assert found.count() == topic.dropDuplicates(["partition", "offset"]).count()
    table = ServingTable(spark, f"{scratch}/table")
    start_price_stream(spark, f"{scratch}/topic", table, f"{scratch}/checkpoint", StubPriceModel(), redelivery="1 hour").awaitTermination()
    assert sorted(map(str, jobs.scored_rows(table).collect())) == sorted(map(str, jobs.price_stream_job(spark, tables("sf0.001")).collect()))


def test_an_emptied_index_stays(spark, scratch):
    read_table(spark, tables("sf0.001"), "serving_docs").write.parquet(f"{scratch}/index")  # a folder in place of an index
    purge_index(spark, Endpoint(path=f"{scratch}/index"))
    index = spark.read.parquet(f"{scratch}/index")
    assert index.isEmpty() and "review_id_indexed" in index.columns

import json
import struct

import pytest
from pyspark.sql import functions as F

from listingflow.operators.messages import decode_payload
from listingflow.plans import catalog_jobs, messaging_jobs as jobs
from listingflow.plans import sql_text
from listingflow.schemas import CURATED_SCHEMA
from tests.conftest import tables
from tests.oracle import assert_same, duck_rows

FLOATS = {"discounted_price", "actual_price", "discount_percentage", "rating"}
INTS = {"rating_count", "product_id_indexed", "user_id_indexed", "review_id_indexed"}


def _f32(x):
    return struct.unpack("f", struct.pack("f", x))[0]


def _no_constants(name):
    raise ValueError(name)


def classify(value):
    """Independent reading of the decoding rules with Python's json module."""
    if value is None or len(value) == 0:
        return "empty", None
    text = bytes(value).decode("utf-8", errors="replace")
    try:
        obj = json.loads(text, parse_constant=_no_constants)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    row = {}
    for field in CURATED_SCHEMA.fieldNames():
        v = obj.get(field)
        if v is None:
            row[field] = None
        elif field in FLOATS:
            if isinstance(v, bool) or not isinstance(v, (int, float)):
                return "malformed", None
            row[field] = _f32(float(v))
        elif field in INTS:
            if isinstance(v, bool) or not isinstance(v, int) or not -2**31 <= v < 2**31:
                return "malformed", None
            row[field] = v
        elif field == "category_list":
            if not isinstance(v, list):
                return "malformed", None
            row[field] = tuple(v)
        else:
            if not isinstance(v, str):
                return "malformed", None
            row[field] = v
    if row["review_id_indexed"] is None:
        return "no_key", row
    return "kept", row


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_and_quarantine_match_python(spark, scale):
    raw = duck_rows('SELECT DISTINCT "partition", "offset", value FROM topic_messages', tables(scale))[1]
    want_kept, want_bad = {}, {}
    for part, off, value in raw:
        status, row = classify(value)
        if status == "kept":
            want_kept[(part, off)] = tuple(row[c] for c in CURATED_SCHEMA.fieldNames())
        elif status in ("malformed", "no_key"):
            want_bad[(part, off)] = status
    got_kept = {}
    for r in jobs.decode_messages_job(spark, tables(scale)).collect():
        vals = tuple(tuple(v) if isinstance(v, list) else v for v in r[3:])
        got_kept[(r.partition, r.offset)] = vals
    got_bad = {(r.partition, r.offset): r.reason for r in jobs.quarantine_messages_job(spark, tables(scale)).collect()}
    assert got_bad == want_bad
    assert got_kept == want_kept


def test_golden_payloads(spark):
    payloads = ['{"review_id_indexed":1,"rating":4}', '{"review_id_indexed":2,"rating":null,"z":1}',
                '{"review_id_indexed":"x","rating":4.5}', '{bad', '', None,
                '{"rating":4.0}', '{"review_id_indexed":3,"rating_count":3.5}', '{"review_id_indexed":4,"rating":"NaN"}',
                '[1,2]', '  ', '{"review_id_indexed":5} trailing', '{"review_id_indexed":6,"rating_count":"12"}',
                # Made-up payload with an escaped non-ASCII character.
                '{"review_id_indexed":7,"product_name":"caf\\u00e9"}']
    df = spark.createDataFrame([(None if p is None else p.encode("utf-8"),) for p in payloads], "value binary")
    got = []
    for r in decode_payload(df).collect():
        if r.status in ("kept", "no_key"):
            got.append((r.status, r.msg.review_id_indexed, r.msg.rating, r.msg.product_name))
        else:
            got.append((r.status,))
    assert got == [
        ("kept", 1, 4.0, None), ("kept", 2, None, None), ("malformed",), ("malformed",),
        ("empty",), ("empty",), ("no_key", None, 4.0, None), ("malformed",), ("malformed",),
        ("malformed",), ("malformed",), ("malformed",), ("malformed",), ("kept", 7, None, "café"),
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_topic_dedup_matches_sql(spark, scale):
    assert_same(jobs.topic_dedup_job(spark, tables(scale)), sql_text("distinct_topic_records"), tables(scale))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_report_matches_sql(spark, scale):
    assert_same(jobs.late_message_report_job(spark, tables(scale)), sql_text("late_records"), tables(scale))


def test_late_report_small_blocks_equal_one_block(spark):
    from listingflow.operators.messages import late_records_report
    topic = spark.read.parquet(tables("odd") + "/topic_messages.parquet")
    a = sorted(late_records_report(topic, block_size=7).collect())
    b = sorted(late_records_report(topic, block_size=1 << 40).collect())
    assert a == b


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_publish_roundtrip_equals_collection(spark, scale):
    got = jobs.publish_roundtrip_job(spark, tables(scale))
    want = catalog_jobs.read_collection_job(spark, tables(scale))
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_publish_listings_keys_and_values(spark):
    out = jobs.publish_listings_job(spark, tables("odd"))
    docs = spark.read.parquet(tables("odd") + "/catalog_docs.parquet")
    assert out.count() == docs.count()
    keys = out.select("key").exceptAll(docs.select(F.col("review_id_indexed").cast("string").alias("key")))
    assert keys.count() == 0
    parsed = out.select(F.from_json("value", CURATED_SCHEMA).alias("m")).select("m.*")
    assert parsed.exceptAll(catalog_jobs.read_collection_job(spark, tables("odd"))).count() == 0


def test_each_message_is_parsed_once(spark):
    plan = jobs.decode_messages_job(spark, tables("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    # Once as a message, and once more to see that it is one value, only where its text might close a list.
    assert plan.count("from_json(StructField(m,ArrayType") == 1
    assert plan.count("from_json") == 2 and "]) THEN isnull(from_json(StructField(m,StringType" in plan

"""Writers, readers and publishers neither lose rows nor take broken input for good."""

import pytest
from pyspark.sql import functions as F

from listingflow.operators.messages import decode_payload
from listingflow.operators.pricing import StubPriceModel
from listingflow.sources.collection import read_collection
from listingflow.sources.csv import read_csv
from listingflow.sources.serving_table import ServingTable
from listingflow.sources.tables import read_table
from listingflow.streaming.price_stream import backfill, start_price_stream
from tests.conftest import tables


def rows(df):
    return sorted(map(str, df.collect()))


def test_backfill_and_streams_do_not_replace_each_other(spark, scratch):
    topic = read_table(spark, tables("sf0.001"), "topic_messages")
    halves = [f"{scratch}/old", f"{scratch}/new"]
    for path, odd in zip(halves, (1, 0)):
        topic.where(F.col("partition") % 2 == odd).write.parquet(path)
    model = StubPriceModel()
    table = ServingTable(spark, f"{scratch}/table")
    backfill(spark, halves[0], table, model)
    for checkpoint in ("first", "second"):
        start_price_stream(spark, halves[1], table, f"{scratch}/{checkpoint}", model).awaitTermination()
    whole = ServingTable(spark, f"{scratch}/whole")
    topic.write.parquet(f"{scratch}/all")
    backfill(spark, f"{scratch}/all", whole, model)
    assert rows(table.read()) == rows(whole.read())


def test_purge_in_dynamic_overwrite_mode(spark, scratch):
    table = ServingTable(spark, f"{scratch}/table").create()
    table.import_snapshot(read_table(spark, tables("sf0.001"), "serving_docs"))
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        table.purge()
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert table.read().isEmpty()


def test_csv_files_in_nested_folders_and_missing_paths(spark, scratch):
    for folder, value in (("dt=1", "a"), ("dt=2/part", "b")):
        spark.createDataFrame([(value,)], "product_id string").write.option("header", True).csv(f"{scratch}/in/{folder}")
    assert rows(read_csv(spark, f"{scratch}/in", ["product_id"])) == ["Row(product_id='a')", "Row(product_id='b')"]
    with pytest.raises(FileNotFoundError):
        read_csv(spark, f"{scratch}/typo")


def test_collection_whose_first_file_lacks_a_column(spark, scratch):
    docs = read_table(spark, tables("sf0.001"), "catalog_docs")
    docs.drop("rating").limit(0).coalesce(1).write.parquet(f"{scratch}/docs")
    docs.coalesce(1).write.mode("append").parquet(f"{scratch}/docs")
    assert read_collection(spark, f"{scratch}/docs").where("rating is not null").count() == docs.where("rating is not null").count()


@pytest.mark.parametrize("text, status", [
    ('{"review_id_indexed":1}', "kept"), (' {"review_id_indexed":1}\n', "kept"),
    ('{"review_id_indexed":1}{"review_id_indexed":2}', "malformed"), ('{"review_id_indexed":1} junk }', "malformed"),
    ("{'review_id_indexed':1}", "malformed"), ('{"review_id_indexed":1},{"review_id_indexed":2}', "malformed"),
    ('{"review_id_indexed":', "malformed"), ("[]", "malformed"), ("5", "malformed"), ("{}", "no_key"), ("", "empty")])
def test_only_one_whole_json_object_is_a_message(spark, text, status):
    found = decode_payload(spark.createDataFrame([(text,)], "value string")).first()
    assert found["status"] == status

"""Failed and simultaneous writers lose nothing: collections, the serving table, topics and their offsets."""

import gzip
import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from listingflow.operators.messages import decode_payload
from listingflow.plans.listing_jobs import ingest_to_collection
from listingflow.sources.collection import read_collection, write_collection
from listingflow.sources.csv import read_csv
from listingflow.sources.serving_table import ServingTable
from listingflow.sources.tables import read_table
from listingflow.sources.versions import Entries
from tests.conftest import tables


def rows(df):
    return sorted(map(str, df.collect()))


def test_a_failed_write_leaves_the_old_collection(spark, scratch):
    docs = read_table(spark, tables("sf0.001"), "catalog_docs")
    path = f"{scratch}/docs"
    write_collection(docs.limit(20), path)
    before = rows(read_collection(spark, path))
    stops = docs.withColumn("rating", F.when(F.col("rating") < 5, F.raise_error(F.lit("stopped")).cast("float")))
    with pytest.raises(Exception, match="stopped"):
        write_collection(stops, path)
    assert rows(read_collection(spark, path)) == before


def test_a_collection_can_be_written_from_itself_in_bounded_room(spark, scratch):
    path = f"{scratch}/docs"
    read_table(spark, tables("sf0.001"), "catalog_docs").limit(20).write.parquet(path)  # written by others
    for n in range(6):
        write_collection(read_collection(spark, path).where(f"abs(hash(about_product)) % 7 <> {n}"), path)
    left = read_table(spark, tables("sf0.001"), "catalog_docs").limit(20).where("abs(hash(about_product)) % 7 = 6")
    assert read_collection(spark, path).count() == left.count()
    assert len([name for name in os.listdir(path) if name.startswith("rows-")]) <= 3


def test_compressed_exports_and_wrong_files(spark, scratch):
    listings = read_table(spark, tables("sf0.001"), "listing_rows")
    plain, mixed = f"{scratch}/plain", f"{scratch}/mixed"
    options = {"header": True, "quoteAll": True, "escape": '"'}
    listings.coalesce(1).write.options(**options).csv(plain)
    listings.where("hash(review_id) % 2 = 0").write.options(**options).csv(mixed)
    listings.where("hash(review_id) % 2 <> 0").write.mode("append").options(**options, compression="gzip").csv(mixed)
    assert rows(read_csv(spark, mixed, multi_line=True)) == rows(read_csv(spark, plain, multi_line=True))
    path = f"{scratch}/docs"
    before = rows(ingest_to_collection(spark, read_csv(spark, mixed, multi_line=True), path))
    with gzip.open(f"{mixed}/orders.csv.gz", "wt") as file:
        file.write("order,amount\n1,2\n")
    with pytest.raises(ValueError, match="none of the wanted columns"):
        ingest_to_collection(spark, read_csv(spark, mixed, multi_line=True), path)
    assert rows(read_collection(spark, path)) == before != []


def test_large_files_are_read_by_many_tasks(spark, scratch):
    """Made-up cells with newlines, quotes and blank lines, in blocks that are smaller than some records."""
    cells = ["plain", "two\nlines", 'say ""hi"", ok', "", "a\n\n\nb\r\nc", 'ends in ""', "long\n" * 900, "é, 🙂\n\"\"\n"]
    made = ['id,text,more']
    for n in range(800):
        made.append(f'{n},"{cells[n % len(cells)]}",{"plain" if n % 3 else ""}')
        if n % 50 == 0:
            made.append("")
    for name, end in (("unix", "\n"), ("dos", "\r\n")):
        with open(f"{scratch}/{name}.csv", "w", newline="", encoding="utf-8") as file:
            file.write(end.join(made) + (end if name == "dos" else ""))
    columns = ["text", "id", "more"]
    expected = rows(read_csv(spark, f"{scratch}/*.csv", columns, multi_line=True))
    assert len(expected) == 1600
    for size in ("3kb", "50kb", "128mb"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        try:
            assert rows(read_csv(spark, f"{scratch}/*.csv", columns, multi_line=True, large_file=1000)) == expected
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
            spark.conf.unset("spark.sql.files.openCostInBytes")


def scored(spark, first, last):
    return spark.range(first, last).selectExpr(
        "id as review_id_indexed", "cast(1 as float) as rating", "timestamp'2026-03-02' as timestamp", "0 as partition", "id as offset")


@pytest.mark.parametrize("change", ["compact", "purge"])
def test_a_batch_written_during_a_change_of_the_log_stays(spark, scratch, monkeypatch, change):
    table = ServingTable(spark, f"{scratch}/table").create()
    table.upsert(scored(spark, 0, 10), 0)
    put = ServingTable._put

    def late(self, rows, folder, overwriting="static"):
        """The batch reaches its folder only after the log was compacted or purged."""
        if overwriting == "dynamic":
            monkeypatch.setattr(ServingTable, "_put", put)
            getattr(ServingTable(spark, table.path), change)()
        put(self, rows, folder, overwriting)

    monkeypatch.setattr(ServingTable, "_put", late)
    table.upsert(scored(spark, 10, 15), 1)
    codes = {r["review_id_indexed"] for r in table.read().collect()}
    assert codes == set(range(15) if change == "compact" else range(10, 15))


def test_batches_and_compactions_at_once(spark, scratch):
    table = ServingTable(spark, f"{scratch}/table").create()
    with ThreadPoolExecutor(4) as pool:
        work = [pool.submit(table.upsert, scored(spark, 10 * n, 10 * n + 10), n) for n in range(8)]
        work += [pool.submit(table.compact) for _ in range(3)]
        for one in work:
            one.result()
    assert table.read().count() == 80


def test_no_change_of_an_entry_is_lost(spark, scratch):
    def count(_):
        return Entries(spark, scratch).change(lambda entry: {"n": (entry or {"n": 0})["n"] + 1})["n"]

    with ThreadPoolExecutor(8) as pool:
        assert sorted(pool.map(count, range(40))) == list(range(1, 41))


@pytest.mark.parametrize("text, status", [
    ('{"review_id_indexed":1}],"m":[{"review_id_indexed":2}', "malformed"),
    ('{"review_id_indexed":1}] ,"z":[{"review_id_indexed":2}', "malformed"),
    ('{"review_id_indexed":1}]} and more {}', "malformed"),
    ('{"review_id_indexed":1,"about_product":"}]","category_list":["}]"]}', "kept"),
    ('{"review_id_indexed":1,"other":[{"a":1}]}', "kept")])
def test_text_that_closes_the_list_it_is_parsed_in(spark, text, status):
    assert decode_payload(spark.createDataFrame([(text,)], "value string")).first()["status"] == status

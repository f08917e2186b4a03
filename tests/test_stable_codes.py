from pyspark.sql import functions as F

from listingflow.plans import listing_jobs
from listingflow.plans.ingest import ingest_listings
from listingflow.schemas import RAW_COLUMNS
from tests.conftest import tables


def _row(product, user, review, price="₹1,099"):
    # Made-up listing rows for the test.
    values = {c: "x" for c in RAW_COLUMNS}
    values.update(discounted_price=price, actual_price=price, discount_percentage="10%", rating="4.1",
                  rating_count="1,234", category="A|B", product_id=product, user_id=user, review_id=review)
    return tuple(values[c] for c in RAW_COLUMNS)


def _raw(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS))


def test_saved_codes_survive_a_newer_export(spark):
    first_export = _raw(spark, [_row("P1", "U1", "R1"), _row("P1", "U2", "R2"), _row("P2", "U1", "R3")])
    first = ingest_listings(first_export)
    old = {(r.kind, r.value): r.code for r in first.dictionaries.collect()}
    newer_export = _raw(spark, [_row("P2", "U1", "R3"), _row("P3", "U3", "R0"), _row("P3", "U3", "R9"),
                                _row("P1", "U2", "R2")])
    second = ingest_listings(newer_export, saved=first.dictionaries)
    new = {(r.kind, r.value): r.code for r in second.dictionaries.collect()}
    for key, code in old.items():
        assert new[key] == code, key
    sizes = {k: sum(1 for (kind, _) in old if kind == k) for k in ("product", "user", "review")}
    assert new[("product", "P3")] == sizes["product"]
    assert new[("user", "U3")] == sizes["user"]
    assert {new[("review", "R0")], new[("review", "R9")]} == {sizes["review"], sizes["review"] + 1}
    assert new[("review", "R0")] < new[("review", "R9")]
    curated = {r.review_id_indexed for r in second.curated.collect()}
    assert curated == {new[("review", v)] for v in ("R3", "R0", "R9", "R2")}


def test_reingest_with_saved_codes_equals_ingest(spark):
    again = listing_jobs.reingest_with_saved_codes_job(spark, tables("odd"))
    once = listing_jobs.ingest_listings_job(spark, tables("odd"))
    assert again.exceptAll(once).count() == 0 and once.exceptAll(again).count() == 0
    assert again.where(F.col("review_id_indexed").isNull()).count() == 0

import pytest

from listingflow.functions import parse_count, parse_price, split_category
from listingflow.operators.encoding import fit_index


def test_number_rules(spark):
    cases = [("₹1,099", 1099.0, 1099), ("₹1,39,900", 139900.0, 139900), ("₹176.63", 176.63, 17663),
             ("64%", 64.0, 64), ("-5", 5.0, 5), ("1e3", 13.0, 13), ("1.5K", 1.5, 15),
             ("Rs. 499", 0.499, 499), ("1.2.3", None, 123), ("16777217", 16777216.0, 16777217),
             ("3,000,000,000", 3.0e9, None), ("|", None, None), ("", None, None), (None, None, None)]
    df = spark.createDataFrame([(c[0],) for c in cases], "raw string")
    got = df.select(parse_price("raw").alias("f"), parse_count("raw").alias("i")).collect()
    for (raw, f, i), row in zip(cases, got):
        assert row.i == i, raw
        if f is None:
            assert row.f is None, raw
        else:
            assert row.f == pytest.approx(f, rel=1e-6), raw


def test_split_category(spark):
    df = spark.createDataFrame([("a|b|",), ("a||b",), ("",), (None,), ("x, y & z",)], "c string")
    got = [r.l for r in df.select(split_category("c").alias("l")).collect()]
    assert got == [["a", "b", ""], ["a", "", "b"], [""], None, ["x, y & z"]]


def test_index_order(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "b", "R10", "R2", "a", "Z", "c", "c"]], "v string")
    got = {r.value: r.code for r in fit_index(df, "v").collect()}
    assert got == {"b": 0, "c": 1, "R10": 2, "R2": 3, "Z": 4, "a": 5}


from listingflow.operators.cleaning import (
    cast_columns, conform_schema, drop_incomplete, filter_equals, flatten_struct, rename_column,
)
from listingflow.operators.messages import drop_empty_messages
from listingflow.schemas import CURATED_SCHEMA


def test_projection_helpers(spark):
    df = spark.createDataFrame([(1, "2", (3, "x"))], "id int, n string, s struct<a:int,b:string>")
    assert rename_column(df, "id", "review_id_indexed").columns[0] == "review_id_indexed"
    assert rename_column(df, "missing", "x").columns == df.columns
    assert flatten_struct(df, "s").columns == ["a", "b"]
    assert cast_columns(df, {"n": "int"}).schema["n"].dataType.simpleString() == "int"
    assert cast_columns(spark.createDataFrame([("x",)], "n string"), {"n": "int"}).first().n is None


def test_conform_schema_by_exact_name(spark):
    df = spark.createDataFrame([("abc", 4, "extra")], "_id string, rating int, other string")
    out = conform_schema(df, CURATED_SCHEMA)
    assert out.columns == CURATED_SCHEMA.fieldNames()
    row = out.first()
    assert row.rating == 4.0 and row.img_link is None and row.product_name is None


def test_drop_incomplete_keeps_empty_values(spark):
    df = spark.createDataFrame([("", [], 1.0), (None, ["a"], 1.0), ("a", ["a"], float("nan"))],
                               "t string, l array<string>, f double")
    assert drop_incomplete(df).count() == 1


def test_filter_equals_null_never_matches(spark):
    df = spark.createDataFrame([("49%", "7,429"), (None, "7,429"), ("49 %", "7,429")], "d string, c string")
    assert filter_equals(df, {"d": "49%", "c": "7,429"}).count() == 1
    assert filter_equals(df, {}).count() == 3


def test_drop_empty_messages(spark):
    df = spark.createDataFrame([(b"{}",), (b"",), (None,)], "value binary")
    assert drop_empty_messages(df).count() == 1

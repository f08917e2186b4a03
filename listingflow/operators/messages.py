"""Curated rows as JSON messages, and topic records back to typed rows.

Decoding is strict about what a kept message is: the payload must be one JSON
object whose fields fit the curated schema. Integers widen into float fields,
a missing field or JSON null gives null and unknown fields are ignored, but a
string in a numeric field (``"NaN"`` included), a fraction or an out-of-range
number in an integer field, or text that is not a JSON object marks the record
malformed. Null or zero-length payloads are empty; a decoded message without a
review code has no key.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingflow.functions.parsing import parse_count, parse_percent, parse_price, parse_rating
from listingflow.schemas import CURATED_COLUMNS, CURATED_SCHEMA

CORRUPT = "_corrupt_record"
# The payload is parsed as the only element of a list, so text before or after the object is an error.
_DECODE_SCHEMA = T.StructType([
    T.StructField("m", T.ArrayType(CURATED_SCHEMA), True), T.StructField(CORRUPT, T.StringType(), True)])
# Text that closes that list itself has a "]" behind an object. It is parsed once more as the value of a
# field, where a "]" cannot follow: what is right in both places is one value.
_CLOSES_LIST = r"\}[ \t\n\r]*\]"
_FIELD_SCHEMA = T.StructType([T.StructField("m", T.StringType(), True), T.StructField(CORRUPT, T.StringType(), True)])
_STRICT = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowNonNumericNumbers": "false",
           "allowSingleQuotes": "false"}
_LENIENT = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
# One JSON object, possibly surrounded by JSON whitespace.
_OBJECT_SHAPE = r"(?s)^[ \t\n\r]*\{.*\}[ \t\n\r]*$"

EMPTY, MALFORMED, NO_KEY, KEPT = "empty", "malformed", "no_key", "kept"


def encode_messages(docs: DataFrame, key_col: str = "review_id_indexed", keep=()) -> DataFrame:
    """``(key, value)``: the key as decimal text, the 16 curated fields as a JSON object.

    Null fields are omitted from the object; numbers stay JSON numbers and the
    category list is an array of strings. Columns in ``keep`` are passed through.
    """
    return docs.select(F.col(key_col).cast("string").alias("key"),
                       F.to_json(F.struct(*[F.col(c) for c in CURATED_COLUMNS])).alias("value"),
                       *keep)


def _payload_text(value_col: str = "value") -> F.Column:
    c = F.col(value_col)
    return c.cast("string")


def decode_payload(df: DataFrame, value_col: str = "value", strict: bool = True) -> DataFrame:
    """Add ``msg`` (the parsed curated struct) and ``status`` (empty/malformed/no_key/kept)."""
    text = _payload_text(value_col)
    options = _STRICT if strict else _LENIENT
    parsed = F.from_json(F.concat(F.lit('{"m":['), text, F.lit("]}")), _DECODE_SCHEMA, options)
    one_value = F.when(text.rlike(_CLOSES_LIST), F.from_json(
        F.concat(F.lit('{"m":'), text, F.lit("}")), _FIELD_SCHEMA, options)[CORRUPT].isNull()).otherwise(True)
    status = (F.when(F.col(value_col).isNull() | (F.length(text) == 0), F.lit(EMPTY))
              .when(F.col("msg").isNull() | ~text.rlike(_OBJECT_SHAPE), F.lit(MALFORMED))
              .when(F.col("msg.review_id_indexed").isNull(), F.lit(NO_KEY))
              .otherwise(F.lit(KEPT)))
    one = F.col(f"_parsed.list.{CORRUPT}").isNull() & (F.size("_parsed.list.m") == 1) & F.col("_parsed.one_value")
    # A generated column is computed once, however many expressions and filters read it.
    both = F.struct(parsed.alias("list"), one_value.alias("one_value"))
    return (df.select("*", F.explode_outer(F.array(both)).alias("_parsed"))
            .withColumn("msg", F.when(one, F.get("_parsed.list.m", F.lit(0))))
            .drop("_parsed").withColumn("status", status))


#: Fields whose numbers some producers send as text, and how listings read such text.
TEXT_NUMBERS = {"discounted_price": parse_price, "actual_price": parse_price, "discount_percentage": parse_percent,
                "rating": parse_rating, "rating_count": parse_count}


def repaired_payload(value_col: str = "value") -> Column:
    """The payload with numbers in place of text in its numeric fields; null where the text holds none.

    Inside JSON text a quote has a backslash before it, so only names and values of fields are found.
    """
    text = _payload_text(value_col)
    sent = F.from_json(text, ", ".join(f"{name} string" for name in TEXT_NUMBERS))
    for name, parse in TEXT_NUMBERS.items():
        as_text = rf'(?<!\\)"{name}"\s*:\s*"[^"\\]*+(?:\\.[^"\\]*+)*+"'
        number = F.replace(parse(sent[name]).cast("string"), F.lit("Infinity"), F.lit("1e999"))  # too large for a float
        text = F.regexp_replace(text, F.lit(as_text), F.concat(F.lit(f'"{name}":'), F.coalesce(number, F.lit("null"))))
    return text


def drop_empty_messages(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Skip records whose payload is null or zero-length."""
    return df.where(F.col(value_col).isNotNull() & (F.length(F.col(value_col)) > 0))


def distinct_records(topic: DataFrame) -> DataFrame:
    """One record per (partition, offset); redelivered copies are identical, so any serves."""
    return topic.dropDuplicates(["partition", "offset"])


def decoded_messages(topic: DataFrame) -> DataFrame:
    """Kept messages: ``partition, offset, timestamp`` and the 16 curated fields."""
    decoded = decode_payload(distinct_records(topic))
    return (decoded.where(F.col("status") == KEPT)
            .select("partition", "offset", "timestamp", *[F.col(f"msg.{c}").alias(c) for c in CURATED_COLUMNS]))


def quarantined_messages(topic: DataFrame) -> DataFrame:
    """Malformed and keyless messages with the reason (malformed wins) and the raw payload text."""
    decoded = decode_payload(distinct_records(topic))
    return (decoded.where(F.col("status").isin(MALFORMED, NO_KEY))
            .select("partition", "offset", "timestamp", F.col("status").alias("reason"),
                    _payload_text().alias("value")))


def late_records_report(topic: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Per partition: records, late records and the largest lateness in seconds.

    A record is late when its timestamp is below the greatest timestamp among lower
    offsets of its partition. The running maximum is computed in two levels so no
    task holds a whole partition: offsets are cut into blocks of ``block_size``, the
    maximum of every earlier block comes from a small per-block table, and only
    the rows of one block are ordered together.
    """
    msgs = distinct_records(topic).select(
        "partition", "offset", "timestamp",
        F.floor(F.col("offset") / F.lit(block_size)).alias("block"))
    block_max = msgs.groupBy("partition", "block").agg(F.max("timestamp").alias("_bmax"))
    earlier_blocks = Window.partitionBy("partition").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    prior = block_max.select("partition", "block", F.max("_bmax").over(earlier_blocks).alias("_prior"))
    earlier_rows = Window.partitionBy("partition", "block").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1)
    within = msgs.withColumn("_within", F.max("timestamp").over(earlier_rows))
    joined = within.join(prior, ["partition", "block"])
    before = F.greatest(F.col("_within"), F.col("_prior"))
    lag = (F.unix_micros(before) - F.unix_micros(F.col("timestamp"))) / F.lit(1e6)
    late = F.col("timestamp") < before
    return (joined.groupBy("partition")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(late).alias("late"),
                 F.coalesce(F.max(F.when(late, lag)), F.lit(0.0)).cast("double").alias("max_lag_seconds")))

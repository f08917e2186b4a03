"""Schemas of the raw export, the curated catalogue, the serving table and the topic."""

from pyspark.sql import types as T

# Raw listing export: 16 text columns, bound by header name.
RAW_COLUMNS = [
    "product_name", "discounted_price", "actual_price", "discount_percentage",
    "rating", "rating_count", "about_product", "user_name", "review_title",
    "review_content", "img_link", "product_link", "product_id", "user_id",
    "review_id", "category",
]
RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

LINK_COLUMNS = ["img_link", "product_link"]
ID_COLUMNS = ["product_id", "user_id", "review_id"]
FLOAT_COLUMNS = ["discounted_price", "actual_price", "discount_percentage", "rating"]
TEXT_COLUMNS = ["product_name", "about_product", "user_name", "review_title", "review_content"]

# Curated document: one per kept review row.
CURATED_SCHEMA = T.StructType([
    T.StructField("product_name", T.StringType(), True),
    T.StructField("discounted_price", T.FloatType(), True),
    T.StructField("actual_price", T.FloatType(), True),
    T.StructField("discount_percentage", T.FloatType(), True),
    T.StructField("rating", T.FloatType(), True),
    T.StructField("rating_count", T.IntegerType(), True),
    T.StructField("about_product", T.StringType(), True),
    T.StructField("user_name", T.StringType(), True),
    T.StructField("review_title", T.StringType(), True),
    T.StructField("review_content", T.StringType(), True),
    T.StructField("img_link", T.StringType(), True),
    T.StructField("product_link", T.StringType(), True),
    T.StructField("product_id_indexed", T.IntegerType(), True),
    T.StructField("user_id_indexed", T.IntegerType(), True),
    T.StructField("review_id_indexed", T.IntegerType(), True),
    T.StructField("category_list", T.ArrayType(T.StringType(), True), True),
])
CURATED_COLUMNS = CURATED_SCHEMA.fieldNames()

# Parsed listing before id encoding: curated fields without links or codes, raw ids kept.
PARSED_COLUMNS = [
    "product_name", "discounted_price", "actual_price", "discount_percentage",
    "rating", "rating_count", "about_product", "user_name", "review_title",
    "review_content", "category_list", "product_id", "user_id", "review_id",
]

# Scored document: curated plus the predicted price.
SCORED_SCHEMA = T.StructType(CURATED_SCHEMA.fields + [T.StructField("optimized_price", T.FloatType(), True)])
SCORED_COLUMNS = SCORED_SCHEMA.fieldNames()

# Serving table: the scored document keyed by a 64-bit review code.
SERVING_SCHEMA = T.StructType([
    f if f.name != "review_id_indexed" else T.StructField("review_id_indexed", T.LongType(), True)
    for f in SCORED_SCHEMA.fields
])
SERVING_COLUMNS = SERVING_SCHEMA.fieldNames()
SERVING_KEY = "review_id_indexed"

# A message topic as a stream source delivers it (the Kafka source layout).
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

# Inputs of the price model, in the order the model expects them.
PRICE_FEATURES = ["actual_price", "rating", "rating_count", "discount_percentage"]

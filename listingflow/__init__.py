"""listingflow: Spark-native processing of product listings and their reviews.

The package turns raw listing exports into a curated review catalogue, encodes
identifiers as dense integer codes, ranks similar products by TF-IDF cosine
similarity, publishes curated rows as JSON messages, scores them with a price
model in Structured Streaming and keeps the latest values per review in a keyed
serving table.

Every operator is a function from DataFrame to DataFrame (or Column to Column);
the caller owns the SparkSession and nothing runs at import time.
"""

__version__ = "0.1.0"

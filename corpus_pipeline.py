"""From raw documents to a tokenized training mix.

Each stage takes the documents that the stage before it kept, written as Parquet and read again:

1. ``languages``: documents whose language cannot be told go.
2. ``exact_copies``: of equal texts one stays.
3. ``near_copies``: of each class of near duplicates one stays.
4. ``mix``: sources are mixed to their weights; a document may come in part, or twice.
5. ``tokens``: texts become token ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm import byte_bpe, exact_dedup, language_id, mixing, near_dedup
from listingflow.llm.jobs import SOURCE_WEIGHTS, VOCABULARY
from listingflow.llm.vocabulary import vocabulary_path
from listingflow.sources.scratch import materialize
from listingflow.sources.tables import read_table

#: Bytes of text that Spark sends to a Python worker at once. Whole texts are long, so its usual
#: 10,000 rows would fill an executor's memory beside its heap.
BATCH_BYTES = 4_000_000


def _send_small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is clear; the languages are learned from the labelled ones among them."""
    _send_small_batches(spark)
    named = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return (language_id.identify(named, language_id.learn_languages(docs))
            .where("accepted").select("row.*"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    _send_small_batches(spark)
    return near_dedup.drop_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The texts that a mix by source weights takes, once for each time it takes them."""
    sized = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", "text",
                        mixing.count_words(F.col("text")).alias("size"))
    taken = mixing.taken_texts(mixing.mix(sized, SOURCE_WEIGHTS))
    return taken.select("row.*", F.col("text").alias("taken_text")).select(*[
        F.col("taken_text").alias(c) if c == "text" else F.length("taken_text").cast("long").alias(c) if c == "n_chars" else c
        for c in docs.columns])


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each text, in place of the text."""
    _send_small_batches(spark)
    return byte_bpe.encode(docs, vocabulary_path(VOCABULARY)).drop("n_chars")


STAGES = [
    ("languages", known_languages),
    ("exact_copies", without_exact_copies),
    ("near_copies", without_near_copies),
    ("mix", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages on the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs

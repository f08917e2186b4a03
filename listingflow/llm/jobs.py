"""The operations of this package applied to a folder of Parquet tables.

Each job takes (spark, tables_dir), works on the whole ``documents`` (or ``pages``) table, and returns one
row per document or page, with digests in place of long results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm import (
    byte_bpe, exact_dedup, fill_in_middle, language_id, mixing, near_dedup, periodic_runs, quality_model,
    quality_rules, repeats, sharding, token_counts, url_rules,
)
from listingflow.llm.vocabulary import vocabulary_path
from listingflow.sources.tables import read_table

#: Weights of the sources, in order of their names, dealt again and again.
SOURCE_WEIGHTS = (3, 1, 2)
#: Shards that ``shard_documents`` fills.
SHARD_NAMES = tuple(f"shard-{n:03d}" for n in range(128))
#: The vocabulary that texts are encoded with.
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: The least quality score of a good text.
GOOD_SCORE = 0.3
#: Rules for page URLs: verdict, host and start of the path.
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of 150% of all words takes, by source weights."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", mixing.count_words(F.col("text")).alias("size"))
    return mixing.mix(docs, SOURCE_WEIGHTS).select("doc_id", "size", "source_size", "target", "taken")


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, symbol, stop-word and repetition counts of each document, and whether its text passes all rules."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality_rules.judge(docs).drop("text")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard that each document goes to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "n_chars")
    return sharding.place(docs, SHARD_NAMES)


def mark_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the one of its equal texts that stays, and how many there are."""
    return exact_dedup.mark_copies(read_table(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps when every repeated string of 200 bytes is removed everywhere."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select(
        F.col("id").alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def mark_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to, named by its smallest doc_id."""
    return near_dedup.near_classes(read_table(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"), "class_id", "class_size", (F.col("id") == F.col("class_id")).alias("kept"))


def count_section_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document and of each of its lines."""
    docs = read_table(spark, tables_dir, "documents")
    return token_counts.count_tokens(docs, vocabulary_path(VOCABULARY)).withColumnRenamed("id", "doc_id")


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    path = vocabulary_path(VOCABULARY)
    encoded = byte_bpe.encode(docs, path).withColumn("ids_sha256", F.sha2("token_ids", 256))
    return byte_bpe.decode(encoded, path).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from three of four folds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = language_id.fold(F.col("doc_id"), 4) == 2
    learned = language_id.learn_languages(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", "text", held_out.alias("held_out")), learned).drop("text")


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of each document, learned from four of five folds of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels")
    model = quality_model.train(docs, labels.where(language_id.fold(F.col("doc_id"), 5) != 0))
    scored = quality_model.score(docs, model)
    return scored.select("doc_id", (language_id.fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def report_runs(docs: DataFrame) -> DataFrame:
    """How many periodic runs each text has, the one that fits its period most often, and digests of all.

    ``exponent_milli`` is 1000 times length over period. Of equal ones the first, then the one with the
    smallest period counts.
    """
    found = periodic_runs.find_runs(docs.select("doc_id", "text"))
    # Exact comparison of length / period; the runs are in order, so an equal one never replaces an earlier one.
    most = F.reduce(F.slice("runs", 2, F.greatest(F.size("runs") - 1, F.lit(0))), F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def rearrange_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document is cut for filling in the middle, with digests of the result and of the text restored from it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return fill_in_middle.restore(fill_in_middle.rearrange(docs)).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule that decides each page's URL, and whether it is allowed."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, url_rules.rule_table(URL_RULES, pages)).drop("url")

"""Jobs over product descriptions in the stored catalogue (``catalog_docs``)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.operators.neighbours import all_anchor_neighbours
from listingflow.operators.similarity import duplicate_groups, rank_similar, similar_to_anchors
from listingflow.operators.text import TextVectors, product_descriptions, tokenize
from listingflow.plans.listing_jobs import ingest_to_collection
from listingflow.plans.similarity import PRODUCT, product_vectors, similar_products, similar_to_anchor
from listingflow.sources.collection import read_collection
from listingflow.sources.scratch import new_location
from listingflow.sources.tables import read_table, table_path

DOCS = "catalog_docs"


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DOCS)


def tokenize_descriptions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's description as lower-case whitespace tokens."""
    described = product_descriptions(_docs(spark, tables_dir))
    return tokenize(described).select(PRODUCT, "tokens")


def term_bucket_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per product and hash bucket (width 20)."""
    vectors = product_vectors(_docs(spark, tables_dir), 20)
    return vectors.term_counts()


def idf_weights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency and IDF weight of every bucket (width 20)."""
    return product_vectors(_docs(spark, tables_dir), 20).idf()


def tfidf_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One unit-length TF-IDF vector of 20 doubles per product."""
    return product_vectors(_docs(spark, tables_dir), 20).dense()


def similar_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 products most similar to product 1, read from the collection."""
    docs = read_collection(spark, table_path(tables_dir, DOCS))
    return similar_products(docs, anchor=1, k=20, width=20)


def rank_all_similar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product ranked by similarity to product 1."""
    return similar_products(_docs(spark, tables_dir), anchor=1, k=None, width=20)


def similar_products_for_anchors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product that ``anchor_requests`` asks for, the 20 most similar products."""
    vectors = product_vectors(_docs(spark, tables_dir), 20).dense()
    return similar_to_anchors(vectors, read_table(spark, tables_dir, "anchor_requests"), PRODUCT, k=20)


def similar_products_wide_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 products most similar to product 1 over 262,144 buckets."""
    return similar_products(_docs(spark, tables_dir), anchor=1, k=20, width=262144)


def similar_products_per_review_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents most similar to product 1's document, each review its own text."""
    docs = (_docs(spark, tables_dir)
            .where(F.col("about_product").isNotNull() & F.col(PRODUCT).isNotNull())
            .select("_id", PRODUCT, "about_product"))
    vectors = TextVectors(docs, [PRODUCT, "_id"], 20)
    # The anchor document: product 1's smallest description, then smallest _id (one row).
    first = (docs.where(F.col(PRODUCT) == 1)
             .orderBy(F.col("about_product").asc(), F.col("_id").asc()).select("_id").first())
    anchor_id = first["_id"] if first else None
    scores = similar_to_anchor(vectors, F.col("_id") == F.lit(anchor_id))
    return rank_similar(scores, [PRODUCT, "_id"], 20).select("_id", PRODUCT, "similarity")


def duplicate_descriptions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products sharing their exact description with another product."""
    return duplicate_groups(product_descriptions(_docs(spark, tables_dir)))


def similar_from_raw_listings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest raw listings into a fresh collection, read it back, rank products like code 1."""
    endpoint = new_location(spark, "curated-collection")
    docs = ingest_to_collection(spark, read_table(spark, tables_dir, "listing_rows"), endpoint)
    return similar_products(docs, anchor=1, k=20, width=20)


def similar_products_all_anchors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every product, its 20 most similar other products (exact)."""
    return all_anchor_neighbours(product_descriptions(_docs(spark, tables_dir)), k=20, width=20, exact=True)


def approx_similar_products_all_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every product, approximately its 20 most similar other products."""
    return all_anchor_neighbours(product_descriptions(_docs(spark, tables_dir)), k=20, width=20, exact=False)

"""Similar products: rank products by TF-IDF cosine similarity of their descriptions.

Each product is represented by its smallest description. Texts are tokenized at
whitespace, hashed into ``width`` buckets, weighted by inverse document frequency
and scaled to unit length; the similarity of two products is the dot product of
their vectors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingflow.operators.similarity import anchor_similarity, rank_similar
from listingflow.operators.text import TextVectors, product_descriptions

PRODUCT = "product_id_indexed"


def similar_to_anchor(vectors: TextVectors, anchor: Column) -> DataFrame:
    """Similarity of every text to the anchor selected by the filter ``anchor``.

    The anchor is picked with a plain filter on the id columns, which Spark pushes
    down to the scan of the term counts. No rows when the anchor is missing.
    """
    found = vectors.vectors.where(anchor).select("vector").first()
    if found is None:
        return vectors.vectors.select(*vectors.id_cols, F.lit(0.0).alias("similarity")).where(F.lit(False))
    return anchor_similarity(vectors.vectors, found["vector"], vectors.id_cols)


def product_vectors(docs: DataFrame, width: int = 20) -> TextVectors:
    """TF-IDF vectors of each product's description."""
    return TextVectors(product_descriptions(docs), PRODUCT, width)


def similar_products(docs: DataFrame, anchor: int = 1, k: int | None = 20, width: int = 20) -> DataFrame:
    """The ``k`` products most similar to ``anchor`` (``k=None``: all, with a rank).

    Ties are broken by product code after rounding the similarity to 6 places. The
    anchor is included; a missing anchor gives no rows.
    """
    vectors = product_vectors(docs, width)
    scores = similar_to_anchor(vectors, F.col(PRODUCT) == F.lit(anchor))
    return rank_similar(scores, PRODUCT, k)

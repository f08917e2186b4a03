"""Text features of product descriptions: tokens, hashed term counts, IDF and TF-IDF.

Each text is one row with one sparse vector from end to end. MLlib's ``HashingTF``
counts its tokens per bucket, ``IDF`` weighs the buckets by
``ln((N + 1) / (df + 1))`` and ``Normalizer`` scales the vector to unit Euclidean
length (a zero vector stays zero). Weighing and scaling change one row at a time, so
nothing is shuffled after the texts are grouped by product, and the same plan serves
20 buckets and 262,144 buckets. The weights, one per bucket, travel with the tasks.
"""

from pyspark.ml.feature import IDF, HashingTF, Normalizer, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingflow.sources.scratch import materialize


def product_descriptions(docs: DataFrame, id_col: str = "product_id_indexed",
                         text_col: str = "about_product") -> DataFrame:
    """One description per product: its smallest text in code-point order.

    Documents without a text or an id are left out.
    """
    return (docs.where(F.col(text_col).isNotNull() & F.col(id_col).isNotNull())
            .groupBy(id_col).agg(F.min(text_col).alias(text_col)))


def tokenize(df: DataFrame, text_col: str = "about_product", out_col: str = "tokens") -> DataFrame:
    """Lower-case and split at each whitespace character (MLlib ``Tokenizer``).

    Leading and inner empty tokens are kept and trailing ones dropped; punctuation
    stays and a no-break space does not split. Rows with a null text must be
    removed first.
    """
    return Tokenizer(inputCol=text_col, outputCol=out_col).transform(df)


def vector_entries(vector: str) -> Column:
    """The stored entries of a sparse vector column, as an array of ``(indices, values)``."""
    stored = F.unwrap_udt(F.col(vector))
    return F.arrays_zip(stored["indices"].alias("indices"), stored["values"].alias("values"))


class TextVectors:
    """TF-IDF vectors of a set of texts keyed by ``id_cols``, at a given width.

    The hashed term counts (far smaller than the texts) are written once to the
    shared checkpoint folder; the IDF weights and the vectors are derived from that
    table, so the texts are scanned, grouped and hashed a single time. ``vectors``
    holds the id columns and ``vector``, the text's unit vector. Without any text
    there are no vectors, and every bucket weighs 0.
    """

    def __init__(self, texts: DataFrame, id_cols, width: int = 20, text_col: str = "about_product"):
        self.id_cols = [id_cols] if isinstance(id_cols, str) else list(id_cols)
        self.width = width
        tokens = tokenize(texts.where(F.col(text_col).isNotNull()), text_col)
        hashed = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=width).transform(tokens)
        self.counted = materialize(hashed.select(*self.id_cols, "tf"), "term-counts")
        self._weights = None if self.counted.isEmpty() else IDF(inputCol="tf", outputCol="tfidf").fit(self.counted)
        weighted = self._weights.transform(self.counted) if self._weights else self.counted.withColumn("tfidf", F.col("tf"))
        self.vectors = Normalizer(inputCol="tfidf", outputCol="vector").transform(weighted).select(*self.id_cols, "vector")

    def term_counts(self) -> DataFrame:
        """``(id..., bucket, tf)``: tokens per text and hash bucket, repeats counted."""
        return self.counted.select(*self.id_cols, F.explode(vector_entries("tf")).alias("entry")).select(
            *self.id_cols, F.col("entry.indices").alias("bucket"), F.col("entry.values").cast("long").alias("tf"))

    def idf(self) -> DataFrame:
        """``(bucket, df, weight)`` for every bucket; ``df`` counts the texts with a token in it."""
        rows = [(bucket, 0, 0.0) for bucket in range(self.width)]
        if self._weights:
            rows = [(bucket, int(n), float(w)) for bucket, (n, w) in enumerate(zip(self._weights.docFreq, self._weights.idf))]
        return self.counted.sparkSession.createDataFrame(rows, "bucket int, df bigint, weight double")

    def dense(self) -> DataFrame:
        """``(id..., vector)`` with ``vector`` a list of ``width`` doubles (for small widths)."""
        return self.vectors.select(*self.id_cols, vector_to_array("vector").alias("vector"))

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, Normalizer, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from listingflow.plans import similarity_jobs as jobs
from listingflow.operators.similarity import similar_to_anchors
from listingflow.operators.text import TextVectors, tokenize
from listingflow.plans.similarity import PRODUCT, product_vectors, similar_products
from tests.conftest import tables

CASES = [
    (jobs.tokenize_descriptions_job, "description_tokens"),
    (jobs.term_bucket_counts_job, "term_bucket_counts"),
    (jobs.idf_weights_job, "idf_weights"),
    (jobs.tfidf_vectors_job, "tfidf_vectors"),
    (jobs.similar_products_job, "products_like_anchor"),
    (jobs.rank_all_similar_job, "similarity_ranking"),
    (jobs.similar_products_wide_job, "products_like_anchor_wide"),
    (jobs.similar_products_per_review_job, "review_texts_like_anchor"),
    (jobs.duplicate_descriptions_job, "shared_descriptions"),
]


def test_golden_similarities(spark):
    texts = spark.createDataFrame(
        [(0, "fast usb cable"), (1, "USB cable cable"), (2, "steel kettle"), (3, "fast charging usb")],
        "product_id_indexed int, about_product string")
    got = {r.product_id_indexed: round(r.similarity, 6) for r in similar_products(texts, 1, None).collect()}
    assert got == {0: 0.723026, 1: 1.0, 2: 0.0, 3: 0.044395}


def test_missing_anchor_gives_no_rows(spark):
    texts = spark.createDataFrame([(0, "a b"), (2, "c")], "product_id_indexed int, about_product string")
    assert similar_products(texts, 1, 20).count() == 0


def test_tokenizer_edge_cases(spark):
    rows = [(0, "A  b\tC, "), (1, " a"), (2, ""), (3, "  "), (4, "a b")]
    df = spark.createDataFrame(rows, "id int, about_product string")
    got = {r.id: r.tokens for r in tokenize(df).collect()}
    assert got == {0: ["a", "", "b", "c,"], 1: ["", "a"], 2: [""], 3: [], 4: ["a b"]}


def test_vectors_equal_mllib_pipeline(spark):
    docs = spark.read.parquet(tables("sf0.01") + "/catalog_docs.parquet")
    texts = (docs.where(F.col("about_product").isNotNull() & F.col("product_id_indexed").isNotNull())
             .groupBy("product_id_indexed").agg(F.min("about_product").alias("about_product")))
    pipeline = Pipeline(stages=[
        Tokenizer(inputCol="about_product", outputCol="words"),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=20),
        IDF(inputCol="tf", outputCol="tfidf"),
        Normalizer(inputCol="tfidf", outputCol="unit"),
    ])
    want = {r.product_id_indexed: r.v for r in pipeline.fit(texts).transform(texts)
            .select("product_id_indexed", vector_to_array("unit").alias("v")).collect()}
    vectors = TextVectors(texts, "product_id_indexed", 20)
    got = {r.product_id_indexed: r.vector for r in vectors.dense().collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-12)


def test_known_buckets_of_tokens(spark):
    words = ["steel", "fast", "é", "kettle", "a", "charging", "usb", "cable"]
    rows = spark.createDataFrame(list(enumerate(words)), "id int, about_product string")
    found = {r.id: r.bucket for r in TextVectors(rows, "id", 20).term_counts().collect()}
    assert [found[i] for i in range(len(words))] == [0, 3, 3, 5, 7, 11, 13, 17]


def test_vectors_of_zero_weight_and_of_no_texts(spark):
    # Made-up texts: with a single text, every bucket it uses weighs ln(2 / 2) = 0.
    one = TextVectors(spark.createDataFrame([(1, "steel kettle")], "id int, about_product string"), "id", 20)
    assert one.dense().first().vector == [0.0] * 20
    none = TextVectors(spark.createDataFrame([], "id int, about_product string"), "id", 20)
    assert none.dense().count() == 0 and none.term_counts().count() == 0
    assert {r.weight for r in none.idf().collect()} == {0.0}


def test_many_anchors_rank_like_each_alone(spark):
    docs = spark.read.parquet(tables("odd") + "/catalog_docs.parquet")
    vectors = product_vectors(docs)
    codes = [r[0] for r in vectors.vectors.select(PRODUCT).orderBy(PRODUCT).limit(3).collect()]
    asked = spark.createDataFrame([(c,) for c in [*codes, codes[0], None, -5]], f"{PRODUCT} int")
    got = similar_to_anchors(vectors.dense(), asked, PRODUCT, k=5, block=7).collect()
    assert {r.anchor_id for r in got} == set(codes)
    for code in codes:
        mine = sorted((r for r in got if r.anchor_id == code), key=lambda r: r["rank"])
        want = similar_products(docs, anchor=code, k=5).collect()
        assert [r[PRODUCT] for r in mine] == [r[PRODUCT] for r in want]
        assert [r.similarity for r in mine] == pytest.approx([r.similarity for r in want], abs=1e-9)

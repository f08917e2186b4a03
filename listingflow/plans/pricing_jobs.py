"""Jobs that build price-model inputs, score documents and train the price model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.operators import pricing
from listingflow.schemas import PRICE_FEATURES
from listingflow.sources.scratch import new_location
from listingflow.sources.tables import read_table

DOCS = "catalog_docs"
LABEL = "discounted_price"


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DOCS)


def held_out(docs: DataFrame) -> F.Column:
    """Documents whose hexadecimal ``_id`` ends in 0, 1 or 2 are held out for evaluation."""
    return F.substring(F.lower(F.col("_id")), -1, 1).isin("0", "1", "2")


def price_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four model inputs per document, in order, 0.0 for a missing value."""
    return pricing.price_features(_docs(spark, tables_dir)).select("_id", "features")


def score_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document scored by the fixed stub model."""
    scored = pricing.score_prices(_docs(spark, tables_dir), pricing.StubPriceModel())
    return scored.select("_id", *PRICE_FEATURES, "optimized_price")


def train_and_reload(spark: SparkSession, docs: DataFrame, seed: int = 42):
    """Fit the forest on the training documents, save it, and load it back."""
    model = pricing.fit_price_model(docs.where(~held_out(docs)), LABEL, seed)
    path = new_location(spark, "price-model")
    pricing.save_model(model, path)
    return pricing.load_model(path)


def held_out_predictions(spark: SparkSession, docs: DataFrame, seed: int = 42) -> DataFrame:
    """``(_id, label, prediction)`` for held-out documents with a label, from the reloaded model."""
    model = train_and_reload(spark, docs, seed)
    test = docs.where(held_out(docs) & F.col(LABEL).isNotNull())
    return pricing.predict(test, model).select("_id", F.col(LABEL).alias("label"), "prediction")


def fit_price_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the forest, reload it, and score the held-out documents."""
    return held_out_predictions(spark, _docs(spark, tables_dir))


def price_model_evaluation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out RMSE of the forest against predicting the training-label mean."""
    docs = _docs(spark, tables_dir)
    labelled = docs.where(F.col(LABEL).isNotNull())
    train_rows, mean = labelled.where(~held_out(labelled)).agg(
        F.count(F.lit(1)), F.avg(F.col(LABEL).cast("double"))).first()
    err = held_out_predictions(spark, docs).withColumn("_mean", F.lit(mean))
    stats = err.agg(
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(F.pow(F.col("label") - F.col("_mean"), 2))).alias("baseline_rmse"),
        F.sqrt(F.avg(F.pow(F.col("label") - F.col("prediction"), 2))).alias("rmse"),
        F.var_pop(F.col("label").cast("double")).alias("_var"))
    return stats.select("train_rows", "test_rows", "baseline_rmse", "rmse",
                        (1 - F.pow(F.col("rmse"), 2) / F.col("_var")).alias("r2"))

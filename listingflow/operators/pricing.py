"""Price model inputs, scoring with any MLlib-style model, and model training.

The model sees four inputs in a fixed order: ``actual_price, rating, rating_count,
discount_percentage``; a missing (null or NaN) input counts as 0 for the model
only, and the scored row keeps its nulls. Scoring runs inside the executors on
whole batches, in batch jobs and in streams alike.
"""

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingflow.schemas import PRICE_FEATURES

FEATURES = "price_features"


def feature_values() -> list[Column]:
    """The four model inputs as doubles, 0.0 for a null or NaN value."""
    return [F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)) for c in PRICE_FEATURES]


def price_features(df: DataFrame, out_col: str = "features") -> DataFrame:
    """Add ``out_col``: the four inputs as a list of doubles (floats widen exactly)."""
    return df.withColumn(out_col, F.array(*feature_values()))


class StubPriceModel(Transformer):
    """A fixed model for checking the scoring path: the mean of two small trees.

    Tree A: 70000 if actual_price > 50000, else 30000 if rating > 3, else 20000.
    Tree B: 25000 if discount_percentage > 35, else 50000 if rating_count > 1000,
    else 40000. It reads the ``price_features`` vector and writes ``prediction``.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        f = vector_to_array(F.col(FEATURES))
        actual, rating, count, discount = f[0], f[1], f[2], f[3]
        tree_a = (F.when(actual > 50000, F.lit(70000.0))
                  .when(rating > 3, F.lit(30000.0)).otherwise(F.lit(20000.0)))
        tree_b = (F.when(discount > 35, F.lit(25000.0))
                  .when(count > 1000, F.lit(50000.0)).otherwise(F.lit(40000.0)))
        return dataset.withColumn("prediction", (tree_a + tree_b) / 2.0)


def predict(df: DataFrame, model) -> DataFrame:
    """Add the model's ``prediction`` (double) from the four inputs of each row."""
    with_features = df.withColumn(FEATURES, array_to_vector(F.array(*feature_values())))
    return model.transform(with_features).drop(FEATURES)


def score_prices(df: DataFrame, model, out_col: str = "optimized_price") -> DataFrame:
    """Append the model's prediction as float ``out_col``; input columns are unchanged.

    ``model`` is any transformer that reads the ``price_features`` vector and
    writes ``prediction`` (a fitted pipeline from :func:`fit_price_model`, or
    :class:`StubPriceModel`).
    """
    scored = predict(df, model)
    return scored.withColumn(out_col, F.col("prediction").cast("float")).drop("prediction")


def fit_price_model(train: DataFrame, label: str = "discounted_price", seed: int = 42,
                    num_trees: int = 20, max_depth: int = 8) -> PipelineModel:
    """Train a random-forest regressor of ``label`` on the four inputs.

    Rows with a null label are left out. Training is distributed: each tree level
    is one aggregation of split statistics over the executors.
    """
    rows = (train.where(F.col(label).isNotNull())
            .select(array_to_vector(F.array(*feature_values())).alias(FEATURES),
                    F.col(label).cast("double").alias("label")))
    forest = RandomForestRegressor(featuresCol=FEATURES, labelCol="label", predictionCol="prediction",
                                   numTrees=num_trees, maxDepth=max_depth, seed=seed)
    return Pipeline(stages=[forest]).fit(rows)


def save_model(model: PipelineModel, path: str) -> None:
    """Save a fitted price model (MLlib format) to ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a price model saved with :func:`save_model`."""
    return PipelineModel.load(path)

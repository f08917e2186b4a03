import math

import pytest

from listingflow.operators.pricing import StubPriceModel, score_prices
from listingflow.plans import pricing_jobs as jobs
from listingflow.plans import sql_text
from tests.conftest import tables
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_features_match_sql(spark, scale):
    assert_same(jobs.price_features_job(spark, tables(scale)), sql_text("price_features"), tables(scale), 12)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stub_scores_match_sql(spark, scale):
    assert_same(jobs.score_prices_job(spark, tables(scale)), sql_text("stub_scored_prices"), tables(scale))


def test_stub_golden_rows(spark):
    rows = [(1099.0, 4.2, 24269, 64.0), (60000.0, 2.0, 5000, 10.0), (None, None, None, None)]
    df = spark.createDataFrame(rows, "actual_price float, rating float, rating_count int, discount_percentage float")
    got = [(r.actual_price, r.optimized_price) for r in score_prices(df, StubPriceModel()).collect()]
    assert got == [(1099.0, 27500.0), (60000.0, 60000.0), (None, 30000.0)]


def test_float_inputs_widen_exactly(spark):
    row = jobs.price_features_job(spark, tables("sf0.01")).where("features[1] > 4.19 and features[1] < 4.21").first()
    assert row.features[1] == 4.19999980926513671875


@pytest.mark.parametrize("scale", ["sf0.1"])
def test_forest_beats_mean_and_is_repeatable(spark, scale):
    first = {r._id: r.prediction for r in jobs.fit_price_model_job(spark, tables(scale)).collect()}
    again = {r._id: r.prediction for r in jobs.fit_price_model_job(spark, tables(scale)).collect()}
    assert first == again
    ev = jobs.price_model_evaluation_job(spark, tables(scale)).first()
    assert ev.test_rows == len(first)
    assert ev.rmse < ev.baseline_rmse
    assert not math.isnan(ev.r2)

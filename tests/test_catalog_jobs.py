import math

import pytest

from listingflow.plans import catalog_jobs as jobs
from listingflow.plans import sql_text
from tests.conftest import tables
from tests.oracle import assert_same, duck_rows

CASES = [
    (jobs.read_collection_job, "curated_collection"),
    (jobs.category_summary_job, "category_summary"),
    (jobs.category_level_counts_job, "category_level_counts"),
    (jobs.product_review_counts_job, "product_review_counts"),
    (jobs.top_discounted_products_job, "top_discounted_products"),
    (jobs.user_activity_job, "user_activity"),
    (jobs.rating_histogram_job, "rating_histogram"),
    (jobs.review_code_collisions_job, "review_code_collisions"),
    (jobs.price_gap_report_job, "price_gap_report"),
    (jobs.serving_preview_job, "serving_preview"),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    assert_same(job(spark, tables(scale)), sql_text(sql), tables(scale))


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_distinct_reviewers_within_error(spark, scale):
    got = {r.product_id_indexed: (r.docs, r.reviewers)
           for r in jobs.approx_distinct_reviewers_job(spark, tables(scale)).collect()}
    _, exact = duck_rows("""SELECT product_id_indexed, count(*), count(DISTINCT user_id_indexed)
                            FROM catalog_docs GROUP BY 1""", tables(scale))
    assert len(got) == len(exact)
    for pid, docs, users in exact:
        assert got[pid][0] == docs
        assert abs(got[pid][1] - users) <= max(1, 0.05 * users)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_price_quantiles_within_rank_error(spark, scale):
    got = {r.category: r for r in jobs.approx_price_quantiles_job(spark, tables(scale)).collect()}
    _, prices = duck_rows("""SELECT category_list[1], list(CAST(actual_price AS DOUBLE) ORDER BY actual_price)
                             FROM catalog_docs
                             WHERE len(category_list) > 0 AND actual_price IS NOT NULL GROUP BY 1""",
                          tables(scale))
    assert len(got) == len(prices)
    for cat, sorted_prices in prices:
        row = got[cat]
        n = len(sorted_prices)
        assert row.docs == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in sorted_prices
            lo = sorted_prices.index(value) + 1
            hi = n - sorted_prices[::-1].index(value)
            # Some rank held by the value lies within 0.01 * n of q * n.
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (cat, q, lo, hi, n)
            assert not math.isnan(value)

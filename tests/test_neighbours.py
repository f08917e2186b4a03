import numpy as np
import pytest

from listingflow.plans import similarity_jobs as jobs
from tests.conftest import tables


def brute_force(spark, scale, k=20):
    """Every pair scored with numpy; each anchor's top k by rounded similarity, then code."""
    rows = jobs.tfidf_vectors_job(spark, tables(scale)).collect()
    ids = np.array([r.product_id_indexed for r in rows])
    mat = np.array([r.vector for r in rows])
    sims = mat @ mat.T
    out = {}
    for i, a in enumerate(ids):
        order = sorted((j for j in range(len(ids)) if j != i), key=lambda j: (-round(sims[i, j], 6), ids[j]))
        out[int(a)] = [(int(ids[j]), float(sims[i, j])) for j in order[:k]]
    return out, dict(zip(ids.tolist(), range(len(ids)))), sims


def _lists(df):
    got = {}
    for r in df.collect():
        got.setdefault(r.anchor_id, []).append((r.rank, r.product_id_indexed, r.similarity))
    return {a: [(p, s) for _, p, s in sorted(v)] for a, v in got.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_exact_all_anchors_equal_brute_force(spark, scale):
    want, _, _ = brute_force(spark, scale)
    got = _lists(jobs.similar_products_all_anchors_job(spark, tables(scale)))
    assert got.keys() == want.keys()
    for a in want:
        assert [p for p, _ in got[a]] == [p for p, _ in want[a]], a
        assert [s for _, s in got[a]] == pytest.approx([s for _, s in want[a]], abs=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approximate_all_anchors_within_bounds(spark, scale):
    want, index, sims = brute_force(spark, scale)
    got = _lists(jobs.approx_similar_products_all_job(spark, tables(scale)))
    assert got.keys() == want.keys()
    recall = []
    for a, listed in got.items():
        others = len(want) - 1
        assert len(listed) == min(20, others)
        ids = [p for p, _ in listed]
        assert a not in ids and len(set(ids)) == len(ids)
        for p, s in listed:
            assert abs(s - sims[index[a], index[p]]) <= 1e-9
        floor = want[a][-1][1]
        recall.append(sum(s >= floor - 1e-12 for _, s in listed) / len(listed))
    assert sum(recall) / len(recall) >= 0.9


def test_candidate_plans_have_no_pair_joins(spark):
    from listingflow.operators import neighbours as nb
    from listingflow.operators.text import product_descriptions
    docs = spark.read.parquet(tables("sf0.01") + "/catalog_docs.parquet")
    members, vectors = nb.description_groups(product_descriptions(docs), "product_id_indexed", "about_product", 20)
    pairs = nb.approximate_pairs(vectors, 20)
    seeded = nb._top_groups(nb._scored(pairs, vectors), 20)
    plans = [pairs, seeded, nb.refine(seeded, vectors, 20, rounds=1), nb.exact_top_groups(vectors, 20)]
    for df in plans:
        plan = df._jdf.queryExecution().executedPlan().toString()
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert node not in plan, node


def test_repeated_blocks_are_not_broadcast(spark):
    from listingflow.operators.similarity import similar_to_anchors
    values = np.random.default_rng(5).integers(0, 4, (300, 6)).astype(float) / 4  # many equal similarities
    vectors = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(values)], "id int, vector array<double>")
    found = similar_to_anchors(vectors, vectors.where("id % 3 > 0"), "id", k=7, block=16)
    rows = sorted((r.anchor_id, r.rank, r.id) for r in found.collect())
    places = np.floor(values @ values.T * 1e6 + 0.5)
    assert rows == [(a, n + 1, int(b)) for a in range(300) if a % 3 for n, b in enumerate(np.argsort(-places[a], kind="stable")[:7])]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "BroadcastHashJoin" in line and "_block" in line]

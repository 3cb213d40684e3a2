import numpy as np

from orgscope.llm import exact_topk
from orgscope.llm.exact_topk import exact_top_k

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows, queries, k):
    fine = [(i, np.floor(64 * np.array(v, dtype=np.float64))) for i, v in rows
            if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    width = max(len(v) for _, v in fine)
    fine = [(i, np.pad(v, (0, width - len(v)))) for i, v in fine]
    out = []
    for q, x in fine:
        if queries(q):
            best = sorted((-int(x @ v), i) for i, v in fine if i != q)[:k]
            out += [(q, r, i, -s) for r, (s, i) in enumerate(best, 1)]
    return sorted(out)


def test_equals_brute_force_with_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(exact_topk, "BLOCK", 150)
    monkeypatch.setattr(exact_topk, "QUERIES", 10)
    r = np.random.default_rng(1)
    unit = r.normal(size=(600, 16))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(unit)]
    rows += [(600 + i, rows[20][1]) for i in range(60)]
    rows += [(700, None), (720, [None] * 16), (740, [float("nan")] * 16), (760, [float("inf")] * 16), (780, [1.0]), (800, []), (820, [0.0] * 16), (None, [1.0] * 16)]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    got = sorted(tuple(r) for r in exact_top_k(df, df.where("vec_id % 20 = 0"), k=7).collect())
    assert got == brute_force(rows, lambda i: i % 20 == 0, 7)


def test_reading_stops_early_only_on_proof():
    """A few close vectors among many distant ones: the small components need not be read."""
    r = np.random.default_rng(2)
    far = r.normal(size=(3000, 32)) * 3
    near = np.full((5, 32), 60.0) + r.integers(-1, 2, (5, 32))
    matrix = np.floor(np.concatenate([far, near]))
    index = exact_topk.index_block(np.arange(len(matrix)), matrix)
    query = np.full((1, 32), 64.0)
    _, found, scores = exact_topk.search_block(index, np.array([-1]), query, 3)
    exact = matrix @ query[0]
    best = np.lexsort((np.arange(len(exact)), -exact))[:3]
    assert found.tolist() == best.tolist() and scores.tolist() == exact[best].tolist()


def test_fewer_vectors_than_results_and_none(spark):
    df = spark.createDataFrame([(0, [1.0], "x"), (1, [2.0], "x")], SCHEMA)
    assert [tuple(r) for r in exact_top_k(df, df.where("vec_id = 0")).collect()] == [(0, 1, 1, 64 * 128)]
    assert exact_top_k(df.limit(0), df.limit(0)).collect() == []

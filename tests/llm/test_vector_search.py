"""Top-k search over bit slices against plain inner products."""

import numpy as np
import pytest

from spindex.llm import vector_search
from spindex.llm.vector_search import top_matches


@pytest.mark.parametrize("block, queries", [(1 << 14, 256), (100, 7)])
def test_matches_equal_plain_products(spark, monkeypatch, block, queries):
    monkeypatch.setattr(vector_search, "BLOCK", block)
    monkeypatch.setattr(vector_search, "QUERIES", queries)
    random_ = np.random.default_rng(6)
    vectors = random_.standard_normal((700, 12)) * 0.3
    vectors[100:140] = vectors[7]  # ties
    vectors[50] = 0
    rows = [(i * 3, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(9001, None, ""), (9002, [float("nan")] * 12, ""), (9003, [None] * 12, ""), (9004, [float("inf")] * 12, ""),
           (None, [1.0] * 12, ""), rows[5], (9005, [1e300] * 12, ""), (9006, [0.5, -0.5], ""), (9007, [], "")]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, score string")
    good = {i: np.floor(np.array(v + [0.0] * (12 - len(v))) * 1024).astype(int) for i, v, _ in [*rows, odd[-2], odd[-1]]}
    got = {}
    for r in top_matches(table, table.where("vec_id % 30 = 0 or vec_id > 9000")).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    asked = [i for i in good if i % 30 == 0 or i > 9000]
    assert sorted(got) == sorted(asked)
    for i in asked:
        best = sorted((-int(good[i] @ v), j) for j, v in good.items() if j != i)[:10]
        assert sorted(got[i]) == [(k + 1, j, -s) for k, (s, j) in enumerate(best)]


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5]), (2, [-3.0]), (3, [0.25])], "vec_id long, embedding array<float>")
    rows = sorted(tuple(r) for r in top_matches(table, table.where("vec_id = 2")).collect())
    assert rows == [(2, 1, 3, -3072 * 256), (2, 2, 1, -3072 * 512)]
    assert top_matches(table.limit(0), table).count() == 0
    assert top_matches(table, table.limit(0)).count() == 0

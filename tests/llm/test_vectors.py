"""Vector searches against brute force, with ties, repeated and unusable vectors."""

import numpy as np
import pytest

from territoria.llm import curve_search, kdtree_search

SCHEMA = "vec_id long, embedding array<float>, score string"


def rows(count):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(count, 12)).astype(np.float32)
    vectors[5:count // 3] = vectors[0]
    return [(k, v.tolist(), "x") for k, v in enumerate(vectors)]


UNUSABLE = [(5000, None, "x"), (5050, [], "x"), (5100, [None] * 12, "x"), (5150, [float("nan")] * 12, "x")]


@pytest.mark.parametrize("cosine", [True, False])
def test_search_matches_brute_force(spark, cosine):
    data = rows(900)
    search = curve_search.nearest_by_cosine if cosine else kdtree_search.top_by_inner_product
    got = {}
    for r in search(spark.createDataFrame(data + UNUSABLE, SCHEMA)).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"]))
    x = np.array([v for _, v, _ in data], np.float64)
    x = x / np.linalg.norm(x, axis=1, keepdims=True) if cosine else np.floor(256 * x)
    assert set(got) == set(range(0, 900, 50))
    for q, found in got.items():
        order = [k for k in np.lexsort((np.arange(900), -np.round(x @ x[q], 12))) if k != q][:5]
        assert sorted(found) == list(zip(range(1, 6), order))


@pytest.mark.parametrize("data", [[], UNUSABLE, rows(3)])
def test_few_or_no_vectors(spark, data):
    table = spark.createDataFrame(data, SCHEMA)
    want = 2 if len(data) == 3 else 0
    assert curve_search.nearest_by_cosine(table).count() == want
    assert kdtree_search.top_by_inner_product(table).count() == want

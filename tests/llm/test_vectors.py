"""Whitening and neighbour search over vectors, against plain numpy."""

import numpy as np
import pytest

from skyledger.llm import code_search, whitening


def _whitened(df):
    rows = whitening.whiten(df, "vec_id", "embedding").collect()
    return rows, {(r["id"], r["component"]): r["whitened"] for r in rows}


def test_whitening_equals_eigenvectors(spark):
    rng = np.random.default_rng(3)
    made_up = rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) * [1, 1, 1, 1, 5, 0.01]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(made_up)], "vec_id bigint, embedding array<double>").repartition(5)
    rows, got = _whitened(df)
    x = np.floor(1024 * made_up).astype(np.int64) + 100_000
    away = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(away.T @ away / len(x))
    values, axes = values[::-1], axes[:, ::-1]
    expected = away @ axes / np.sqrt(values)
    found = np.array([[got[i, k + 1] for k in range(6)] for i in range(len(x))])
    assert np.allclose(found * np.sign((found * expected).sum(axis=0)), expected, atol=1e-8)
    deviation = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert all(int(r["deviation"]) == deviation[r["id"]] and r["n"] == len(x) for r in rows)
    assert all(r["explained"] == pytest.approx(values[r["component"] - 1] / values.sum()) for r in rows)
    assert rows[0]["identity_error"] < 1e-9


def test_whitening_leaves_out_what_has_no_variance(spark):
    # Third dimension constant, second one twice the first: a single component is left.
    schema = "vec_id bigint, embedding array<double>, n string"
    rows = [(i, [i / 4, i / 2, 7.0], "extra") for i in range(8)]
    odd = [(90, None, ""), (91, [1.0, None, 2.0], ""), (92, [float("nan"), 1.0, 1.0], ""), (93, [float("inf"), 1.0, 1.0], "")]
    found, _ = _whitened(spark.createDataFrame(rows + odd, schema))
    assert {(r["id"], r["component"]) for r in found} == {(i, 1) for i in range(8)}
    assert found[0]["identity_error"] < 1e-9
    same, _ = _whitened(spark.createDataFrame([(1, [1.0, 2.0], ""), (None, [1.0, 2.0], "")], schema))
    none, _ = _whitened(spark.createDataFrame(odd[:1], schema))
    assert same == none == []


def test_whitening_of_huge_entries_stays_exact(spark):
    df = spark.createDataFrame([(i, [v]) for i, v in enumerate([0.0, 1e9, 3e9, 1e300])], "vec_id bigint, embedding array<double>")
    x = [100_000 + v for v in (0, 1024 * 10**9, min(3 * 1024 * 10**9, 1 << 40), 1 << 40)]
    found, _ = _whitened(df)
    assert {r["id"]: int(r["deviation"]) for r in found} == {i: (4 * v - sum(x)) ** 2 for i, v in enumerate(x)}


def _made_up(rows, dims=24, lengths=(1.0, 1.0)):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(rows, dims)) + 2 * rng.normal(size=(9, dims))[rng.integers(0, 9, rows)]
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True) * rng.uniform(*lengths, size=(rows, 1))


def _neighbours(spark, rows, k=20):
    found = {}
    for r in code_search.nearest(spark.createDataFrame(rows, "id bigint, vector array<double>, asked boolean"), k).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    return {q: sorted(hits) for q, hits in found.items()}


@pytest.mark.parametrize("lengths", [(1.0, 1.0), (0.5, 2.0)])
def test_neighbours_mostly_equal_brute_force(spark, lengths):
    vectors = _made_up(3000, lengths=lengths)
    found = _neighbours(spark, [(i, v.tolist(), i % 20 == 0) for i, v in enumerate(vectors)])
    hits = 0
    for i in range(0, 3000, 20):
        scores = vectors @ vectors[i]
        scores[i] = -np.inf
        assert [rank for rank, _, _ in found[i]] == list(range(1, 21))
        assert all(score == pytest.approx(scores[other], abs=1e-12) for _, other, score in found[i])
        hits += len(set(np.argsort(-scores)[:20]) & {other for _, other, _ in found[i]})
    assert hits / (150 * 20) >= 0.95


def test_index_finds_every_code_within_the_radius():
    rng = np.random.default_rng(1)
    codes = rng.integers(0, 256, (2000, code_search.CODE_BYTES), dtype=np.uint8)
    codes[:500] = codes[0]
    codes[:500, :3] ^= rng.integers(0, 256, (500, 3), dtype=np.uint8)
    index = code_search.SubstringIndex(codes)
    for radius in (0, 3, 15, 16, 40, 60, 128):
        distance = np.bitwise_count(codes ^ codes[7]).sum(axis=1)
        assert index.within(codes[7], radius).tolist() == np.flatnonzero(distance <= radius).tolist()


def test_neighbours_of_odd_rows(spark):
    one = [1.0, 0.0, 0.0]
    rows = [(i, one, i == 20) for i in (5, 3, 20, 9, 7)]  # ties go to the smaller id
    rows += [(40, [-1.0], True), (41, None, True), (42, [0.0, 0.0, 0.0], True), (43, [None, 1.0, 1.0], True), (None, one, True),
             (44, [float("inf"), 0.0, 0.0], False), (3, one, False)]
    found = _neighbours(spark, rows, k=3)
    assert found == {20: [(1, 3, 1.0), (2, 5, 1.0), (3, 7, 1.0)], 40: [(1, 3, -1.0), (2, 5, -1.0), (3, 7, -1.0)]}
    assert len(_neighbours(spark, rows, k=20)[20]) == 5
    assert _neighbours(spark, rows[:1]) == _neighbours(spark, [(1, None, True)]) == {}

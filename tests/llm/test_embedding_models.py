"""Whitening and hard negatives against dense linear algebra and full rankings."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardline.llm import negatives, whitening


@pytest.mark.parametrize("kind", ["random", "ties", "diagonal", "flat", "zero"])
def test_leading_components_of_hard_matrices(kind):
    rng = np.random.default_rng(2)
    values = {"random": rng.random(20), "ties": np.repeat([5.0, 3.0, 1.0, 1e-3], 5), "diagonal": np.arange(20.0) // 2,
              "flat": np.append(np.zeros(17), [1, 2, 3]), "zero": np.zeros(20)}[kind]
    turn = np.eye(20) if kind == "diagonal" else np.linalg.qr(rng.normal(size=(20, 20)))[0]
    matrix = (turn * values) @ turn.T
    found, vectors = whitening.leading_components((matrix + matrix.T) / 2, 8)
    want = np.sort(values)[::-1][:8]
    assert len(found) == (want > 0).sum() and np.allclose(found, want[want > 0], atol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
    assert np.allclose(vectors @ matrix, found[:, None] * vectors, atol=1e-12)


def test_counts_of_eigenvalues_above_a_shift():
    matrix = np.diag([4.0, 4.0, 1.0, -2.0])
    assert whitening.eigenvalues_above(*whitening.tridiagonal(matrix), np.array([-3.0, 0.0, 2.0, 5.0])).tolist() == [4, 3, 2, 0]


def test_whitening_far_from_the_origin(spark):
    rng = np.random.default_rng(5)
    x = (rng.normal(size=(700, 6)) @ rng.normal(size=(6, 6)) * 100).astype(int) + 10**9
    rows = [(k, row.tolist(), "x") for k, row in enumerate(x)]
    odd = [(900, None, "x"), (901, [1, None, 3, 4, 5, 6], "x"), (902, [1, 2], "x"), (903, [3, 2], "x"), (904, [], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>, N string")
    got = {r.vec_id: r for r in whitening.whiten(table, 4).collect()}
    assert sorted(got) == [*range(700), 902, 903, 904]
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = ((x - x.mean(0)) @ vectors / np.sqrt(values))[:, :-5:-1]
    assert np.allclose(np.abs([got[k].whitened for k in range(700)]), np.abs(want), atol=1e-8)
    assert np.allclose(got[0].explained, values[:-5:-1] / values.sum()) and got[0].identity_error < 1e-10
    sums = [sum(column) for column in x.T.tolist()]
    assert all(got[k].deviation == sum((700 * a - s) ** 2 for a, s in zip(x[k].tolist(), sums)) for k in range(700))
    # two vectors of another length vary in one direction, and a single one in none
    assert np.allclose(np.abs([got[902].whitened, got[903].whitened]), 1) and got[904].whitened == []
    assert whitening.whiten(table.limit(0)).count() == 0


def test_fixed_point_vectors(spark):
    rows = spark.createDataFrame([([0.5, -0.26],), ([float("nan"), 1.0],), ([None, 1.0],), (None,), ([],)], "v array<double>")
    assert [r[0] for r in rows.select(whitening.fixed_point(F.col("v"), 4)).collect()] == [[2, -2], None, None, None, []]


@pytest.mark.parametrize("shard_rows", [8_192, 60])
def test_hard_negatives_match_full_rankings(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(negatives, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 7)
    rng = np.random.default_rng(8)
    centres = rng.integers(-9, 10, (5, 8))
    x = np.array([centres[k % 5] + rng.integers(-3, 4, 8) for k in range(400)])  # small numbers, so that scores tie
    x[10] = 0
    labels = [(k + (k % 7 == 0)) % 5 for k in range(400)]
    odd = [(None, [1] * 8, 1), (900, None, 1), (910, [1] * 8, None), (920, [None] + [1] * 7, 1), (930, [5], 2), (3, x[3].tolist(), labels[3])]
    table = spark.createDataFrame([(k, row.tolist(), labels[k]) for k, row in enumerate(x)] + odd, "vec_id long, vector array<long>, label int")
    want = []
    for a in range(0, 400, 10):
        scores = x @ x[a]
        order = [k for k in np.lexsort((np.arange(400), -scores)).tolist() if k != a]
        for p in [k for k in order if labels[k] == labels[a]][:5]:
            found = [k for k in order if labels[k] != labels[a] and 80 * scores[p] <= 100 * scores[k] <= 100 * scores[p]]
            want += [(a, p, rank, k, scores[p], scores[k]) for rank, k in enumerate(found[:5], 1)]
    out = negatives.hard_negatives(table.withColumn("shard", F.lit("x")), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, out.collect())) == sorted(want)
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_search_stops_before_the_end_of_its_lists():
    rows = np.zeros((5_000, 4))
    rows[:, 0], rows[:40, 1] = np.arange(5_000) % 50, 1_000
    lists, read = negatives.SortedLists(rows), []

    class Counted(np.ndarray):
        def __getitem__(self, at):
            read.append(np.size(at) if isinstance(at, np.ndarray) else 0)
            return super().__getitem__(at)

    lists.rows = rows.view(Counted)
    found, = lists.search(np.array([1.0, 1, 0, 0]), np.ones(5_000, bool), np.array([-np.inf]), np.array([np.inf]), 3)
    assert found[0].tolist() == [39, 38, 37] and max(read) < 1_000

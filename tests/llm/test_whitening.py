"""Whitening against numpy's own covariance and whole numbers of any size."""

import numpy as np
import pytest

from marquee.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, n string, x string"


def whitened(spark, rows, **kwargs):
    return whitening.whiten(spark.createDataFrame([(i, v, "clash", "clash") for i, v in rows], SCHEMA).repartition(3), **kwargs).toPandas()


@pytest.mark.parametrize("size", [1, 1e6, 1e11])
def test_equals_numpy(spark, size):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((700, 7)) @ rng.standard_normal((7, 7)) + 3) * size
    vectors[:200] = vectors[0]
    odd = [None, [], [None] * 7, [float("nan")] * 7, [1.0] * 6 + [float("inf")], [1.0]]
    rows = [*enumerate(vectors.tolist()), (3, vectors[3].tolist()), *((1000 + i, v) for i, v in enumerate(odd))]
    got = whitened(spark, rows, components=5)
    fixed = [[int(np.floor(64 * c)) for c in v] for _, v in rows[:701]]
    sums = [sum(column) for column in zip(*fixed)]
    deviation = [sum((701 * c - s) ** 2 for c, s in zip(v, sums)) for v in fixed]
    assert sorted(got.vec_id) == sorted([i for i, _ in rows[:701]] * 5) and set(got.n) == {701}
    first = got[(got.component == 1) & (got.vec_id != 3)].sort_values("vec_id").deviation
    if max(deviation) < 1 << 63:
        assert first.tolist() == [d for (i, _), d in zip(rows, deviation) if i != 3]
    else:
        assert first.isna().sum() == sum(d >= 1 << 63 for (i, _), d in zip(rows, deviation) if i != 3)
    centred = np.array(fixed, float) - np.array(sums, float) / 701
    values, directions = np.linalg.eigh(centred.T @ centred / 701)
    for k in range(5):
        want = (centred @ directions[:, -1 - k] / np.sqrt(values[-1 - k]))[:700]
        own = got[(got.component == k + 1)].drop_duplicates("vec_id").sort_values("vec_id")
        assert np.allclose(own.whitened * np.sign(own.whitened @ want), want, atol=1e-7)
        assert own.explained.iloc[0] == pytest.approx(values[-1 - k] / values.sum())
    assert got.identity_error.max() < 1e-7


def test_directions_without_variance_are_left_out(spark):
    assert not len(whitened(spark, [(1, [1.0, 2.0])])) and not len(whitened(spark, [(i, [1.0, 2.0]) for i in range(9)]))
    got = whitened(spark, [(i, [float(i), 2.0 * i, 5.0]) for i in range(9)])
    assert set(got.component) == {1} and len(got) == 9 and got.identity_error.max() < 1e-9


def test_nothing(spark):
    assert not len(whitened(spark, [])) and not len(whitened(spark, [(1, None), (2, [])]))

"""Whitened components against numpy's eigenvectors, on vectors made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import whitening

SCHEMA = "vec_id bigint, v array<float>, component string"


def test_components_are_the_covariance_eigenvectors(spark):
    random = np.random.default_rng(3)
    good = (random.normal(size=(400, 6)) @ random.normal(size=(6, 6)) + 50).astype("float32")
    rows = [(i, v.tolist(), "x") for i, v in enumerate(good)]
    bad = [(900, None, "x"), (901, [], "x"), (902, [1.0] * 5, "x"), (903, [1.0, None] * 3, "x"), (904, [math.nan] * 6, "x"), (905, [math.inf] * 6, "x")]
    got = whitening.whiten(spark.createDataFrame(rows + bad, SCHEMA).repartition(3), F.col("v"), [F.col("vec_id")], 4, 1024, 7)
    got = got.orderBy("vec_id", "component").toPandas()
    whole = np.floor(good.astype("float64") * 1024).astype("int64") + 7
    n, above = len(whole), whole - whole.mean(axis=0)
    spreads, directions = np.linalg.eigh(above.T @ above / n)
    wanted = (above @ directions[:, ::-1] / np.sqrt(spreads[::-1]))[:, :4]
    found = got.whitened.to_numpy().reshape(n, 4)
    assert np.allclose(found * np.sign((found * wanted).sum(axis=0)), wanted, atol=1e-8)
    assert np.allclose(got.explained[:4], (spreads[::-1] / spreads.sum())[:4])
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9 and set(got.n) == {n}
    exact = [sum((n * int(c) - int(s)) ** 2 for c, s in zip(v, whole.sum(axis=0))) for v in whole]
    assert got.deviation[::4].tolist() == exact


@pytest.mark.parametrize("vectors, known", [([], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 5.0, 2.0], [3.0, 5.0, 6.0], [2.0, 5.0, 4.0]], 1)])
def test_flat_directions_have_no_component(spark, vectors, known):
    rows = spark.createDataFrame([(None, v, None) for v in vectors], SCHEMA)
    got = whitening.whiten(rows, F.col("v"), [F.col("vec_id")]).collect()
    assert len(got) == known * len(vectors)
    if known:
        assert sorted(abs(round(r.whitened, 6)) for r in got) == [0.0, 1.224745, 1.224745] and round(got[0].explained, 9) == 1

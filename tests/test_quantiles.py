"""Distributed exact quantiles against NumPy, including many ranges and ties."""

from __future__ import annotations

import numpy as np
import pytest

from shoplens.functions import quantiles


@pytest.mark.parametrize("per_range", [100_000, 700])
@pytest.mark.parametrize("n,distinct", [(1, 1), (2, 2), (6, 6), (5000, 40), (20000, 20000)])
def test_matches_numpy(spark, monkeypatch, n, distinct, per_range):
    monkeypatch.setattr(quantiles, "VALUES_PER_RANGE", per_range)
    rng = np.random.default_rng(n)
    values = rng.integers(0, distinct, size=n).astype(float) * 1.5 - 7
    df = spark.createDataFrame([(float(v), float(-v) if i % 5 else None) for i, v in enumerate(values)], "a double, b double")
    probs = [0.0, 0.2, 0.25, 0.5, 0.8, 0.95, 1.0]
    got = quantiles.exact_quantiles_many(df, {"a": probs, "b": [0.3, 0.5]})
    for q in probs:
        assert got["a"][q] == pytest.approx(float(np.quantile(values, q)), rel=1e-12, abs=1e-12)
    b = np.array([-v for i, v in enumerate(values) if i % 5])
    for q in [0.3, 0.5]:
        expected = float(np.quantile(b, q)) if len(b) else None
        assert (got["b"][q] is None and expected is None) or got["b"][q] == pytest.approx(expected, rel=1e-12, abs=1e-12)


def test_box_example(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5, 100]], "x double")
    q = quantiles.exact_quantiles(df, "x", [0.25, 0.5, 0.75])
    assert (q[0.25], q[0.5], q[0.75]) == (2.25, 3.5, 4.75)


def test_empty_column(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert quantiles.exact_quantiles(df, "x", [0.5]) == {0.5: None}


def test_distribution_distance_matches_numpy_across_ranges(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "VALUES_PER_RANGE", 7)
    rng = np.random.default_rng(3)
    a, b = np.round(rng.normal(size=300), 1), np.round(rng.normal(0.4, 1.3, size=500), 1)
    first = spark.createDataFrame([(float(v), 1.0, None) for v in a] + [(None, 2.0, None), (float("nan"), 3.0, None)], "x double, same double, none double")
    second = spark.createDataFrame([(float(v), 1.0, 1.0) for v in b], "x double, same double, none double")
    at = np.unique(np.concatenate([a, b]))
    expected = np.abs((a[:, None] <= at).mean(axis=0) - (b[:, None] <= at).mean(axis=0)).max()
    got = quantiles.distribution_distances(first, second, ["x", "none"])
    assert got["x"] == pytest.approx(expected, abs=1e-12) and got["none"] is None
    assert quantiles.distribution_distances(second, first, ["x"]) == {"x": got["x"]}
    assert quantiles.distribution_distances(first, first, ["x", "same"]) == {"x": 0.0, "same": 0.0}

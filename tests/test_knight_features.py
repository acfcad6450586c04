"""Feature-table jobs against DuckDB, plus hand-made cases for scalers, split and selection."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shoplens.operators import features as feat
from shoplens.operators import profiling, selection
from shoplens.plans import knight_features as jobs

CASES = [
    (jobs.validate_feature_tables, jobs.VALIDATE_FEATURE_TABLES_SQL),
    (jobs.feature_drift, jobs.FEATURE_DRIFT_SQL),
    (jobs.feature_profile, jobs.FEATURE_PROFILE_SQL),
    (jobs.class_distribution, jobs.CLASS_DISTRIBUTION_SQL),
    (jobs.class_histograms, jobs.CLASS_HISTOGRAMS_SQL),
    (jobs.feature_histograms, jobs.FEATURE_HISTOGRAMS_SQL),
    (jobs.class_scatter_points, jobs.CLASS_SCATTER_POINTS_SQL),
    (jobs.correlation_matrix, jobs.CORRELATION_MATRIX_SQL),
    (jobs.target_correlation, jobs.TARGET_CORRELATION_SQL),
    (jobs.scaling_check, jobs.SCALING_CHECK_SQL),
    (jobs.normalize_features, jobs.NORMALIZE_FEATURES_SQL),
    (jobs.unlabelled_scatter_points, jobs.UNLABELLED_SCATTER_POINTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, compare_with_sql, job, sql, folder):
    data_dir = request.getfixturevalue(folder)
    compare_with_sql(job(spark, data_dir), sql, data_dir, rel=1e-6)


def test_split_class_shares_add_up(spark, sf_dir):
    rows = jobs.split_class_shares(spark, sf_dir).collect()
    whole = {r["class"]: r["count"] for r in jobs.class_distribution(spark, sf_dir).collect()}
    for split in ("train", "validation"):
        assert sum(r["share"] for r in rows if r["split"] == split) == pytest.approx(1.0)
    assert {c: sum(r["count"] for r in rows if r["class"] == c) for c in whole} == whole


def test_scalers_on_small_columns(spark):
    df = spark.createDataFrame([(1, 1.0, 7.0), (2, 2.0, 7.0), (3, 3.0, 7.0)], "id int, a double, c double")
    z = [r["a"] for r in feat.zscore_population(df, ["a", "c"]).orderBy("id").collect()]
    assert z == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    assert [r["c"] for r in feat.zscore_population(df, ["c"]).collect()] == [0.0, 0.0, 0.0]
    assert [r["a"] for r in feat.standardize(df, ["a"]).orderBy("id").collect()] == pytest.approx([-1.0, 0.0, 1.0])
    assert [r["c"] for r in feat.standardize(df, ["c"]).collect()] == [7.0, 7.0, 7.0]
    assert [r["a"] for r in feat.normalize(df, ["a"]).orderBy("id").collect()] == pytest.approx([0.0, 0.5, 1.0])
    assert [r["c"] for r in feat.normalize(df, ["c"]).collect()] == [7.0, 7.0, 7.0]


def test_pairwise_correlation_skips_nulls(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (4.0, 4.0), (None, 9.0), (7.0, None)], "x double, y double")
    got = {(r["feature_a"], r["feature_b"]): r["r"] for r in feat.correlation_matrix(df, ["x", "y"]).collect()}
    assert got[("x", "y")] == pytest.approx(0.928571, abs=1e-6)
    assert got[("x", "x")] == 1.0
    constant = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0)], "x double, y double")
    got = {(r["feature_a"], r["feature_b"]): r["r"] for r in feat.correlation_matrix(constant, ["x", "y"]).collect()}
    assert got[("x", "y")] is None and got[("y", "y")] is None


def test_histogram_bins_per_class(spark):
    df = spark.createDataFrame([("A", 0.0), ("A", 10.0), ("B", 1.0), ("B", 1.0)], "cls string, v double")
    rows = profiling.histograms(df, ["v"], group="cls", groups=["A", "B"]).collect()
    a = {r["bin"]: r["count"] for r in rows if r["class"] == "A"}
    b = [r for r in rows if r["class"] == "B"]
    assert a[0] == 1 and a[19] == 1 and sum(a.values()) == 2
    assert b[0]["lower"] == 0.5 and b[-1]["upper"] == pytest.approx(1.5)
    assert {r["bin"]: r["count"] for r in b}[10] == 2
    with pytest.raises(profiling.MissingClass):
        profiling.histograms(df, ["v"], group="cls", groups=["A", "C"])


@pytest.mark.parametrize("n", [1, 2, 7, 1500])
def test_split_sizes_exact_and_stable(spark, n):
    df = spark.range(n).withColumnRenamed("id", "key")
    a = {r["key"]: r["split"] for r in feat.split_dataset(df, "key").collect()}
    b = {r["key"]: r["split"] for r in feat.split_dataset(df.repartition(5).orderBy("key", ascending=False), "key").collect()}
    assert a == b
    assert sum(1 for s in a.values() if s == "train") == math.floor(0.8 * n)
    c = {r["key"]: r["split"] for r in feat.split_dataset(df, "key", seed=7).collect()}
    if n > 100:
        assert c != a


def test_vif_two_correlated_features(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=4000)
    y = 0.8 * x + 0.6 * rng.normal(size=4000)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    rows = {r["feature"]: r for r in selection.variance_inflation(spark, df, ["x", "y"]).collect()}
    r = np.corrcoef(x, y)[0, 1]
    assert rows["x"]["vif"] == pytest.approx(1 / (1 - r * r), rel=1e-6)
    assert rows["x"]["tolerance"] == pytest.approx(1 - r * r, rel=1e-6)


def test_vif_matches_least_squares(spark, sf_dir):
    df = spark.read.parquet(f"{sf_dir}/knight_train.parquet")
    features = profiling.feature_columns(df)
    pdf = df.select(*features).dropna().toPandas().to_numpy()
    got = {r["feature"]: r["vif"] for r in selection.variance_inflation(spark, df, features).collect()}
    for i, name in enumerate(features[:5]):
        others = np.delete(pdf, i, axis=1)
        design = np.column_stack([np.ones(len(pdf)), others])
        beta, *_ = np.linalg.lstsq(design, pdf[:, i], rcond=None)
        resid = pdf[:, i] - design @ beta
        r2 = 1 - resid.var() / pdf[:, i].var()
        assert got[name] == pytest.approx(1 / (1 - r2), rel=1e-5)


def test_select_by_vif_keeps_all_below_limit(spark, sf_dir):
    rows = jobs.select_by_vif(spark, sf_dir).collect()
    assert rows and all(r["vif"] is not None and r["vif"] < 5 for r in rows)


def test_explained_variance_reaches_threshold(spark, sf_dir):
    rows = jobs.explained_variance(spark, sf_dir).orderBy("component").collect()
    assert len(rows) == 31
    assert rows[-1]["cumulative_pct"] == pytest.approx(100.0)
    pcts = [r["pct"] for r in rows]
    assert pcts == sorted(pcts, reverse=True)
    first = next(r["component"] for r in rows if r["cumulative_pct"] >= 90)
    assert all(r["selected"] == (r["component"] <= first) for r in rows)


def test_prepare_feature_sets(spark, sf_dir, tmp_path):
    out = jobs.prepare_feature_sets(spark, sf_dir, str(tmp_path / "sets"))
    splits = {r["split"]: r["n"] for r in out.groupBy("split").count().withColumnRenamed("count", "n").collect()}
    train = spark.read.parquet(f"{sf_dir}/knight_train.parquet")
    usable = train.where(profiling.is_class("knight")).count()
    assert splits["train"] == math.floor(0.8 * usable)
    assert splits["train"] + splits["validation"] == usable
    assert splits.get("quarantine", 0) == train.count() - usable
    written = spark.read.option("header", True).csv(str(tmp_path / "sets" / "train"))
    assert written.count() == splits["train"]


def test_explained_variance_matches_numpy(spark, sf_dir):
    df = spark.read.parquet(f"{sf_dir}/knight_train.parquet")
    features = profiling.feature_columns(df)
    pdf = df.where(profiling.is_class("knight")).toPandas()
    pdf["knight"] = (pdf["knight"] == "Sith").astype(float)
    x = pdf[features + ["knight"]].dropna().to_numpy()
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    values = np.sort(np.linalg.eigvalsh(np.cov(z.T, bias=True)))[::-1]
    expected = 100 * values / values.sum()
    got = [r["pct"] for r in jobs.explained_variance(spark, sf_dir).orderBy("component").collect()]
    assert np.allclose(got, expected, atol=1e-8)

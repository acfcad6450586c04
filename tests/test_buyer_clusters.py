"""Clustering and projection: planted clusters, fixed-point property, elbow rule and PCA."""

from __future__ import annotations

import numpy as np
import pytest

from shoplens.operators import clustering
from shoplens.plans import buyer_clusters as jobs
from shoplens.plans import segmentation


def test_spend_features_match_sql(spark, sf_dir, compare_with_sql):
    compare_with_sql(jobs.spend_features(spark, sf_dir), jobs.SPEND_FEATURES_SQL, sf_dir)


def test_nearest_centre_matches_brute_force():
    rng = np.random.default_rng(8)
    points, centres = rng.integers(0, 6, size=(500, 2)).astype(float), rng.integers(0, 6, size=(9, 2)).astype(float)
    _, nearest = clustering._kernels()
    label, d2 = nearest(points.T, centres)
    every = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
    assert (label == every.argmin(axis=1)).all() and (d2 == every.min(axis=1)).all()


def test_planted_clusters_are_found(spark):
    rng = np.random.default_rng(5)
    centres = np.array([[0.0, 0.0], [10.0, 0.0], [0.0, 10.0]])
    rows = [(i, *(centres[i % 3] + rng.normal(scale=0.3, size=2)).tolist()) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, a double, b double")
    points = clustering.scaled_points(df, "id", ["a", "b"])
    centroids, cost = clustering.kmeans(points, 3, restarts=3)
    labels = {r["id"]: r["cluster"] for r in clustering.assign(points, centroids).collect()}
    groups = {}
    for i, c in labels.items():
        groups.setdefault(i % 3, set()).add(c)
    assert all(len(v) == 1 for v in groups.values()) and len({min(v) for v in groups.values()}) == 3
    assert centroids == sorted(centroids)


def test_clusters_are_a_fixed_point(spark, small_dir):
    rows = jobs.customer_clusters(spark, small_dir).collect()
    points = clustering.scaled_points(
        jobs.buyer_features(spark, small_dir), "customer_id", jobs.BEHAVIOUR
    ).toPandas().set_index("customer_id")
    clusters = {r["customer_id"]: r["cluster"] for r in rows}
    x = points.to_numpy()
    label = np.array([clusters[i] for i in points.index])
    means = {c: x[label == c].mean(axis=0) for c in set(label)}
    ids = sorted(means)
    for row, c in zip(x, label):
        d = [float(np.sum((row - means[j]) ** 2)) for j in ids]
        assert d[ids.index(c)] <= min(d) + 1e-9


def test_fewer_distinct_points_than_clusters_leave_no_gaps(spark):
    df = spark.createDataFrame([(i, float(i % 3), float(i % 3)) for i in range(12)], "id long, a double, b double")
    points = clustering.scaled_points(df, "id", ["a", "b"])
    centroids, cost = clustering.kmeans(points, 6, restarts=2)
    assert cost == pytest.approx(0.0)
    assert {r["id"]: r["cluster"] for r in clustering.assign(points, centroids).collect()} == {i: i % 3 for i in range(12)}


def test_elbow_point_rule(spark):
    curve = spark.createDataFrame([(1, 100.0), (2, 70.0), (3, 20.0), (4, 15.0), (5, 12.0)], "k int, inertia double")
    row = clustering.elbow_point(curve).first()
    assert row["k"] == 3 and row["second_difference"] == pytest.approx(45.0)


def test_elbow_curve_starts_with_total_sum_of_squares(spark, small_dir):
    rows = jobs.elbow_curve(spark, small_dir).orderBy("k").collect()
    assert [r["k"] for r in rows] == list(range(1, 11))
    pts = clustering.scaled_points(jobs.spend_features(spark, small_dir), "user_id", ["total_spent", "order_count"]).toPandas()
    x = pts[["_x0", "_x1"]].to_numpy()
    assert rows[0]["inertia"] == pytest.approx(float(((x - x.mean(axis=0)) ** 2).sum()), rel=1e-9)
    assert all(a["inertia"] >= b["inertia"] - 1e-9 for a, b in zip(rows, rows[1:]))


def test_pca_matches_numpy(spark, small_dir):
    got = jobs.rfm_pca_projection(spark, small_dir).toPandas().set_index("customer_id").sort_index()
    pts = clustering.scaled_points(jobs.buyer_features(spark, small_dir), "customer_id", jobs.RFM).toPandas()
    pts = pts.set_index("customer_id").sort_index()
    x = pts.to_numpy()
    values, vectors = np.linalg.eigh(np.cov(x.T))
    order = np.argsort(values)[::-1]
    for j, name in enumerate(["pc1", "pc2"]):
        v = vectors[:, order[j]]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        assert np.allclose(got[name].to_numpy(), x @ v, atol=1e-8)


def test_centroids_are_cluster_means(spark, small_dir):
    points = jobs.rfm_clusters_2d(spark, small_dir).toPandas()
    centres = jobs.projected_centroids(spark, small_dir).toPandas().set_index("cluster")
    means = points.groupby("cluster")[["pc1", "pc2"]].mean()
    assert np.allclose(centres.loc[means.index].to_numpy(), means.to_numpy(), atol=1e-9)


@pytest.mark.parametrize("folder", ["small_dir", "sf_dir"])
def test_summary_matches_sql(spark, request, compare_with_sql, folder):
    data_dir = request.getfixturevalue(folder)
    compare_with_sql(jobs.segmentation_summary(spark, data_dir), jobs.SEGMENTATION_SUMMARY_SQL, data_dir)


def test_summary_counts(spark, small_dir):
    row = jobs.segmentation_summary(spark, small_dir).first()
    assert row["customers"] > 0 and 1 <= row["clusters"] <= 6 and 1 <= row["segments"] <= 6


def test_reports_and_clustering_read_the_stored_buyers(spark, odd_dir, tmp_path, compare_with_sql):
    table = jobs.build_customer_table(spark, odd_dir, "customers_check", str(tmp_path))
    compare_with_sql(
        table.drop("cluster"),
        f"SELECT * EXCLUDE (segment), segment FROM ({segmentation.SEGMENTED_BUYERS_SQL})",
        odd_dir,
    )
    for report, sql in (
        (segmentation.segment_distribution, segmentation.SEGMENT_DISTRIBUTION_SQL),
        (segmentation.segment_metrics, segmentation.SEGMENT_METRICS_SQL),
        (segmentation.customer_segmentation_report, segmentation.CUSTOMER_SEGMENTATION_REPORT_SQL),
    ):
        result = report(spark, odd_dir, buyers=spark.table("customers_check"))
        assert not any("shop_events" in path for path in result.inputFiles())
        compare_with_sql(result, sql, odd_dir)
    again = {tuple(r) for r in jobs.customer_clusters(spark, odd_dir, buyers=table).collect()}
    assert again == {tuple(r) for r in table.select("customer_id", "cluster").collect()}


def test_no_buyers_give_an_empty_table(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/shop_events.parquet").limit(0).write.parquet(str(tmp_path / "shop_events.parquet"))
    assert jobs.build_customer_table(spark, str(tmp_path), "no_customers_check", str(tmp_path)).count() == 0

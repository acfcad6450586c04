"""Buyer clustering and projection: k-means, elbow search and PCA.

Points are buyers, features are z-scored with the population deviation.

K-means runs many configurations at once: every requested k times every seeded restart.
MLlib fits one configuration per call, so an elbow search of nine k values with ten
restarts would scan the points some two thousand times; here each pass serves all
configurations together:

* k-means++ seeding picks the next centre of every configuration in one pass, by
  weighted sampling (the point with the largest ``log(u) / D^2`` wins, ``u`` a uniform
  drawn from a hash of the point key, seed and step, so the draw does not depend on how
  rows are partitioned);
* each Lloyd step is one pass in which every task assigns its points to the nearest
  centre of every configuration (NumPy over Arrow batches) and emits per-cluster sums;
  Spark adds the sums per configuration and cluster.

Only centres and per-cluster sums (configurations x k rows) reach the driver. The best
restart per k is kept, clusters are numbered by their sorted centres, and the final
assignment is one array expression per row (ties go to the lower cluster).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.materialize import materialize
from shoplens.operators.features import zscore_population

SEED = 42
RESTARTS = 10


def spend_features(priced: DataFrame) -> DataFrame:
    """Per buyer: exact total spend, purchase rows and mean purchase value."""
    return (
        priced.groupBy("user_id")
        .agg(F.sum("price").cast("decimal(20,2)").alias("total_spent"), F.count(F.lit(1)).alias("order_count"))
        .withColumn("avg_order_value", F.col("total_spent").cast("double") / F.col("order_count"))
    )


def scaled_points(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``(key, _x0.._xN)``: missing values as 0, then z-scored with the population deviation."""
    raw = df.select(key, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"_x{i}") for i, c in enumerate(columns)])
    return zscore_population(raw, [f"_x{i}" for i in range(len(columns))])


def _dims(points: DataFrame) -> list[str]:
    return [c for c in points.columns if c.startswith("_x")]


def _nearest(centroids: Sequence[Sequence[float]], dims: Sequence[str]):
    """0-based index of the nearest centroid; ties go to the lower index."""
    distances = []
    for centre in centroids:
        d = None
        for c, value in zip(dims, centre):
            term = (F.col(c) - F.lit(float(value))) * (F.col(c) - F.lit(float(value)))
            d = term if d is None else d + term
        distances.append(d)
    arr = F.array(*distances)
    return (F.array_position(arr, F.array_min(arr)) - 1).cast("int")


def total_sum_of_squares(points: DataFrame) -> float:
    """Inertia of one cluster: squared distances of all points to their mean."""
    dims = _dims(points)
    n = points.count()
    row = points.agg(*[F.var_pop(c).alias(c) for c in dims]).first()
    return float(sum((row[c] or 0.0) for c in dims) * n)


def _kernels():
    """NumPy helpers used inside tasks, created here so they travel with the task code."""

    def uniform(ids: np.ndarray, seed: int, step: int) -> np.ndarray:
        """Uniforms in (0, 1) from a SplitMix64 hash of the point key, seed and step."""
        with np.errstate(over="ignore"):
            z = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            z = z + np.uint64((seed * 1_000_003 + step * 7919) & 0xFFFFFFFFFFFFFFFF)
            z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
            z = z ^ (z >> np.uint64(31))
        return ((z >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)

    def nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest centre of every point; ties go to the lower number.

        ``x`` has one row a feature. One centre at a time keeps every step a pass over plain vectors.
        """
        label, least = np.zeros(x.shape[1], np.int64), np.full(x.shape[1], np.inf)
        for number, centre in enumerate(centres):
            d2 = np.zeros(x.shape[1])
            for values, at in zip(x, centre):
                gap = values - at
                gap *= gap
                d2 += gap
            np.copyto(label, number, where=d2 < least)
            np.minimum(least, d2, out=least)
        return label, least

    return uniform, nearest


def _seed_step(points: DataFrame, key: str, dims: list[str], configs: list[tuple[int, int]], centres: dict[int, list], step: int) -> dict[int, list[float]]:
    """The next k-means++ centre of every configuration that still needs one."""
    active = [c for c, (k, _) in enumerate(configs) if k > step]
    uniform, nearest = _kernels()

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[int, tuple[float, list[float]]] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.array([pdf[c].to_numpy(dtype=np.float64) for c in dims])
            ids = pdf[key].to_numpy(dtype=np.int64)
            for c in active:
                u = uniform(ids, configs[c][1], step)
                if step == 0:
                    score = np.log(u)
                else:
                    _, d2 = nearest(x, np.array(centres[c]))
                    with np.errstate(divide="ignore"):
                        score = np.where(d2 > 0, np.log(u) / d2, -np.inf)
                i = int(np.argmax(score))
                if c not in best or score[i] > best[c][0]:
                    best[c] = (float(score[i]), x[:, i].tolist())
        yield pd.DataFrame(
            {"config": list(best), "score": [v[0] for v in best.values()], "centre": [v[1] for v in best.values()]}
        )

    found = points.mapInPandas(pick, schema="config int, score double, centre array<double>")
    winners = found.groupBy("config").agg(F.max_by("centre", "score").alias("centre")).collect()
    return {r["config"]: list(r["centre"]) for r in winners}


def _lloyd_step(points: DataFrame, key: str, dims: list[str], active: list[int], centres: dict[int, np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, float]]:
    """One assignment pass for the active configurations: per cluster sums, counts and a checksum of the members, and the cost.

    The checksum adds whole numbers, so it does not depend on the order of the rows.
    """
    d = len(dims)
    uniform, nearest = _kernels()

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = {c: (np.zeros((len(centres[c]), d)), np.zeros(len(centres[c])), np.zeros(len(centres[c]), np.int64), np.zeros(len(centres[c]))) for c in active}
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.array([pdf[c].to_numpy(dtype=np.float64) for c in dims])
            marks = np.floor(uniform(pdf[key].to_numpy(dtype=np.int64), 0, 0) * 2**31)
            for c in active:
                label, d2 = nearest(x, centres[c])
                total, count, members, cost = acc[c]
                for j in range(d):
                    total[:, j] += np.bincount(label, weights=x[j], minlength=len(centres[c]))
                count += np.bincount(label, minlength=len(centres[c]))
                members += np.bincount(label, weights=marks, minlength=len(centres[c])).astype(np.int64)
                cost += np.bincount(label, weights=d2, minlength=len(centres[c]))
        rows = {"config": [], "cluster": [], "n": [], "members": [], "cost": [], **{f"s{j}": [] for j in range(d)}}
        for c, (total, count, members, cost) in acc.items():
            for k in range(len(count)):
                rows["config"].append(c)
                rows["cluster"].append(k)
                rows["n"].append(float(count[k]))
                rows["members"].append(int(members[k]))
                rows["cost"].append(float(cost[k]))
                for j in range(d):
                    rows[f"s{j}"].append(float(total[k, j]))
        yield pd.DataFrame(rows)

    schema = "config int, cluster int, n double, members bigint, cost double, " + ", ".join(f"s{j} double" for j in range(d))
    partial = points.mapInPandas(sums, schema=schema)
    totals = partial.groupBy("config", "cluster").agg(
        F.sum("n").alias("n"), F.sum("members").alias("members"), F.sum("cost").alias("cost"), *[F.sum(f"s{j}").alias(f"s{j}") for j in range(d)]
    ).collect()
    out: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, float]] = {}
    for c in active:
        out[c] = (np.zeros((len(centres[c]), d)), np.zeros(len(centres[c])), np.zeros(len(centres[c]), np.int64), 0.0)
    for r in totals:
        total, count, members, cost = out[r["config"]]
        total[r["cluster"]] = [r[f"s{j}"] for j in range(d)]
        count[r["cluster"]] = r["n"]
        members[r["cluster"]] = r["members"]
        out[r["config"]] = (total, count, members, cost + r["cost"])
    return out


def kmeans_many(points: DataFrame, ks: Sequence[int], seed: int = SEED, restarts: int = RESTARTS) -> dict[int, tuple[list[list[float]], float]]:
    """Best-of-``restarts`` k-means for every k in ``ks``: ``{k: (sorted centroids, inertia)}``.

    ``points`` is ``(key, _x0.._xN)`` with an integer key. Every configuration is seeded with
    k-means++ and iterated until no point changes its cluster; at that point each centre is the
    mean of the points nearest to it. The lowest inertia per k is kept. With fewer than k
    distinct points there are as many centroids as distinct points.
    """
    dims = _dims(points)
    key = points.columns[0]
    cached = points.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _kmeans_passes(cached, key, dims, ks, seed, restarts)
    finally:
        cached.unpersist()


def _kmeans_passes(points: DataFrame, key: str, dims: list[str], ks: Sequence[int], seed: int, restarts: int) -> dict[int, tuple[list[list[float]], float]]:
    results: dict[int, tuple[list[list[float]], float]] = {}
    for k in ks:
        if k <= 1:
            centre = [list(map(float, points.agg(*[F.avg(c) for c in dims]).first()))]
            results[k] = (centre, total_sum_of_squares(points))
    configs = [(k, seed + r) for k in ks if k > 1 for r in range(restarts)]
    if not configs:
        return results
    centres: dict[int, list] = {c: [] for c in range(len(configs))}
    for step in range(max(k for k, _ in configs)):
        for c, centre in _seed_step(points, key, dims, configs, centres, step).items():
            centres[c].append(centre)
    current = {c: np.array(v) for c, v in centres.items()}
    cost: dict[int, float] = {}
    seen: dict[int, set] = {c: set() for c in current}
    active = list(current)
    while active:
        still = []
        for c, (total, count, members, cost[c]) in _lloyd_step(points, key, dims, active, current).items():
            filled = count > 0
            # Points between two equally near centres could change sides for ever, so any
            # earlier membership ends the run, not only the last one.
            if tuple(members) in seen[c]:
                current[c] = current[c][filled]
                continue
            seen[c].add(tuple(members))
            current[c][filled] = total[filled] / count[filled][:, None]
            still.append(c)
        active = still
    for k in {k for k, _ in configs}:
        best = min((c for c, (kk, _) in enumerate(configs) if kk == k), key=lambda c: (cost[c], c))
        results[k] = (sorted(current[best].tolist()), cost[best])
    return results


def kmeans(points: DataFrame, k: int, seed: int = SEED, restarts: int = RESTARTS) -> tuple[list[list[float]], float]:
    """Centroids (sorted coordinate by coordinate) and inertia of the best of ``restarts`` runs."""
    return kmeans_many(points, [k], seed, restarts)[k]


def assign(points: DataFrame, centroids: Sequence[Sequence[float]]) -> DataFrame:
    """Add ``cluster``: the nearest centroid, ties to the lower cluster."""
    return points.withColumn("cluster", _nearest(centroids, _dims(points)))


def inertia(points: DataFrame, centroids: Sequence[Sequence[float]]) -> float:
    """Sum of squared distances of points to their nearest centroid."""
    dims = _dims(points)
    best = None
    for centre in centroids:
        d = None
        for c, value in zip(dims, centre):
            term = (F.col(c) - F.lit(float(value))) * (F.col(c) - F.lit(float(value)))
            d = term if d is None else d + term
        best = d if best is None else F.least(best, d)
    return float(points.agg(F.sum(best).alias("s")).first()["s"] or 0.0)


def elbow_curve(spark: SparkSession, points: DataFrame, max_k: int = 10, seed: int = SEED, restarts: int = RESTARTS) -> DataFrame:
    """Inertia for k = 1..max_k; k = 1 is the exact total sum of squares."""
    fits = kmeans_many(points, list(range(2, max_k + 1)), seed, restarts)
    rows = [(1, total_sum_of_squares(points))] + [(k, fits[k][1]) for k in range(2, max_k + 1)]
    return spark.createDataFrame(rows, "k int, inertia double")


def elbow_point(curve: DataFrame) -> DataFrame:
    """The k in 2..max_k-1 with the largest ``I(k-1) - 2 I(k) + I(k+1)``, smallest k on ties."""
    ordered = Window.orderBy("k")
    second = curve.select(
        "k", (F.lag("inertia").over(ordered) - 2 * F.col("inertia") + F.lead("inertia").over(ordered)).alias("second_difference")
    ).where(F.col("second_difference").isNotNull())
    return second.orderBy(F.col("second_difference").desc(), F.col("k").asc()).limit(1)


def pca_components(points: DataFrame, k: int = 2) -> np.ndarray:
    """Top ``k`` principal axes (columns), each signed so its largest-magnitude entry is positive."""
    dims = _dims(points)
    vectors = VectorAssembler(inputCols=dims, outputCol="_v").transform(points)
    pc = np.array(PCA(k=k, inputCol="_v", outputCol="_p").fit(vectors).pc.toArray(), copy=True)
    for j in range(pc.shape[1]):
        if pc[np.argmax(np.abs(pc[:, j])), j] < 0:
            pc[:, j] = -pc[:, j]
    return pc


def project(points: DataFrame, components: np.ndarray, names: Sequence[str] = ("pc1", "pc2")) -> DataFrame:
    """Add the projections of the scaled features onto each component."""
    dims = _dims(points)
    out = points
    for j, name in enumerate(names):
        expr = None
        for i, c in enumerate(dims):
            term = F.col(c) * F.lit(float(components[i, j]))
            expr = term if expr is None else expr + term
        out = out.withColumn(name, expr)
    return out


def prepared_points(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Scaled points, written once to the checkpoint folder because every fit rescans them."""
    return materialize(scaled_points(df, key, columns))

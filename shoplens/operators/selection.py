"""Feature selection statistics: explained variance and variance inflation.

Both need only the Pearson correlation matrix of complete rows, which MLlib computes as a
distributed tree aggregation; the resulting ``k x k`` matrix (k = number of features) is
small and is decomposed on the driver with NumPy.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# 1 - R^2 below this is treated as perfect collinearity (infinite inflation).
COLLINEAR_TOLERANCE = 1e-10


def complete_correlation(df: DataFrame, columns: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pearson matrix over rows where every column is present, and a mask of constant columns.

    A constant column's row and column are set to 0 (its scaled values are all 0).
    """
    columns = list(columns)
    complete = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).dropna()
    spread = complete.agg(*[(F.max(c) - F.min(c)).alias(f"d{i}") for i, c in enumerate(columns)]).first()
    constant = np.array([spread[f"d{i}"] is None or spread[f"d{i}"] == 0 for i in range(len(columns))])
    vectors = VectorAssembler(inputCols=columns, outputCol="_v").transform(complete).select("_v")
    matrix = Correlation.corr(vectors, "_v", "pearson").first()[0].toArray()
    matrix = np.nan_to_num(matrix, nan=0.0)
    matrix[constant, :] = 0.0
    matrix[:, constant] = 0.0
    for i in range(len(columns)):
        if not constant[i]:
            matrix[i, i] = 1.0
    return matrix, constant


def explained_variance(spark: SparkSession, matrix: np.ndarray, threshold_pct: float = 90.0) -> DataFrame:
    """Share of variance per principal component of standardised columns, with the running
    share and ``selected`` up to the first component reaching ``threshold_pct``."""
    eigenvalues = np.sort(np.clip(np.linalg.eigvalsh(matrix), 0.0, None))[::-1]
    total = float(eigenvalues.sum())
    rows, running, reached = [], 0.0, False
    for i, value in enumerate(eigenvalues, start=1):
        pct = 100.0 * float(value) / total if total > 0 else 0.0
        running += pct
        rows.append((i, pct, running, not reached))
        reached = reached or running >= threshold_pct
    return spark.createDataFrame(rows, "component int, pct double, cumulative_pct double, selected boolean")


def inflation_factors(matrix: np.ndarray, constant: np.ndarray | None = None) -> list[tuple[float | None, float]]:
    """``(vif, tolerance)`` per column from its least-squares fit on the others.

    With standardised columns the fit is ``R_oo beta = r_o`` and ``R^2 = r_o . beta``.
    Perfect collinearity (and a constant column) gives ``vif`` None and tolerance 0.
    """
    k = matrix.shape[0]
    out = []
    for i in range(k):
        if constant is not None and constant[i]:
            out.append((None, 0.0))
            continue
        others = [j for j in range(k) if j != i and not (constant is not None and constant[j])]
        if not others:
            out.append((1.0, 1.0))
            continue
        sub = matrix[np.ix_(others, others)]
        target = matrix[others, i]
        beta, *_ = np.linalg.lstsq(sub, target, rcond=None)
        r2 = float(target @ beta)
        tolerance = 1.0 - r2
        if tolerance < COLLINEAR_TOLERANCE:
            out.append((None, 0.0))
        else:
            out.append((1.0 / tolerance, tolerance))
    return out


def variance_inflation(spark: SparkSession, df: DataFrame, features: Sequence[str]) -> DataFrame:
    """VIF and tolerance of every feature over complete rows."""
    matrix, constant = complete_correlation(df, features)
    rows = [(f, vif, tol) for f, (vif, tol) in zip(features, inflation_factors(matrix, constant))]
    return spark.createDataFrame(rows, "feature string, vif double, tolerance double")


def select_by_vif(spark: SparkSession, df: DataFrame, features: Sequence[str], limit: float = 5.0) -> DataFrame:
    """Drop the feature with the largest VIF (infinite first, ties by name) until all are below
    ``limit``; the correlation matrix is computed once and reused for every round."""
    matrix, constant = complete_correlation(df, features)
    kept = list(range(len(features)))
    while kept:
        sub = matrix[np.ix_(kept, kept)]
        factors = inflation_factors(sub, constant[kept])
        worst = None
        for position, (vif, _) in enumerate(factors):
            score = float("inf") if vif is None else vif
            name = features[kept[position]]
            if worst is None or score > worst[0] or (score == worst[0] and name < worst[1]):
                worst = (score, name, position)
        if worst[0] < limit:
            break
        kept.pop(worst[2])
    factors = inflation_factors(matrix[np.ix_(kept, kept)], constant[kept]) if kept else []
    rows = [(features[i], vif) for i, (vif, _) in zip(kept, factors)]
    return spark.createDataFrame(rows, "feature string, vif double")

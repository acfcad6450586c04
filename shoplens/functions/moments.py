"""Pairwise-complete second moments of many columns in one pass.

Each task reduces its rows to ``d x d`` matrices with NumPy (``d`` = number of columns):
for every pair ``(a, b)``, the rows where both are present, their sums, sums of squares
and the cross product. Values are first shifted by the column means, which keeps the sums
numerically stable. The per-task matrices are summed by Spark (one row per matrix cell),
so neither the rows nor the per-task partials are gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FIELDS = ["n", "sa", "sb", "saa", "sbb", "sab"]


def pairwise_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(a, b, n, sa, sb, saa, sbb, sab)`` for every ordered pair of ``columns``.

    ``a`` and ``b`` are 0-based column positions; the sums run over rows where both
    columns are present (nulls and NaN count as missing), on mean-shifted values.
    """
    columns = list(columns)
    d = len(columns)
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(columns)]).first()
    shift = np.array([means[f"m{i}"] or 0.0 for i in range(d)])
    names = [f"_c{i}" for i in range(d)]
    values = df.select(*[F.col(c).cast("double").alias(n) for c, n in zip(columns, names)])

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = {k: np.zeros((d, d)) for k in _FIELDS}
        for pdf in batches:
            x = pdf[names].to_numpy(dtype=np.float64) - shift
            present = ~np.isnan(x)
            m = present.astype(np.float64)
            x0 = np.where(present, x, 0.0)
            acc["n"] += m.T @ m
            sa = x0.T @ m
            acc["sa"] += sa
            acc["sb"] += sa.T
            saa = (x0 * x0).T @ m
            acc["saa"] += saa
            acc["sbb"] += saa.T
            acc["sab"] += x0.T @ x0
        yield pd.DataFrame({k: [acc[k].ravel().tolist()] for k in _FIELDS})

    schema = ", ".join(f"{k} array<double>" for k in _FIELDS)
    per_task = values.mapInPandas(partials, schema=schema)
    cells = per_task.select(F.posexplode(F.arrays_zip(*_FIELDS)).alias("cell", "v"))
    summed = cells.groupBy("cell").agg(*[F.sum(f"v.{k}").alias(k) for k in _FIELDS])
    return summed.select(
        (F.col("cell") / d).cast("int").alias("a"), (F.col("cell") % d).cast("int").alias("b"), *_FIELDS
    )


# A variance term below this share of the sum of squares counts as a constant column.
CONSTANT_TOLERANCE = 1e-10


def pearson_from_moments(moments: DataFrame):
    """Pearson r per pair from ``pairwise_moments``; null for fewer than two rows or a
    column that is constant over the shared rows; exactly 1 on a non-constant diagonal."""
    n = F.col("n")
    va = F.col("saa") - F.col("sa") * F.col("sa") / n
    vb = F.col("sbb") - F.col("sb") * F.col("sb") / n
    cov = F.col("sab") - F.col("sa") * F.col("sb") / n
    usable = (n >= 2) & (va > F.lit(CONSTANT_TOLERANCE) * F.col("saa")) & (vb > F.lit(CONSTANT_TOLERANCE) * F.col("sbb"))
    r = F.least(F.greatest(cov / F.sqrt(va * vb), F.lit(-1.0)), F.lit(1.0))
    return F.when(usable & (F.col("a") == F.col("b")), F.lit(1.0)).when(usable, r)

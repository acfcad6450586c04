"""Feature preparation: label encoding, scalers, correlations and an exact seeded split.

Scaler statistics are one aggregation whose single row is applied as literals in one
projection, so scaling stays inside whole-stage code generation.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import CLASS_CODES
from shoplens.functions.moments import pairwise_moments, pearson_from_moments
from shoplens.operators.profiling import DEFAULT_TARGET

TARGET_CODE = "_target_code"


def encode_label(df: DataFrame, target: str = DEFAULT_TARGET, mapping: Mapping[str, int] = CLASS_CODES, output: str | None = None) -> DataFrame:
    """Replace (or add as ``output``) the label with its code; unknown labels become null."""
    code = None
    for label, value in mapping.items():
        code = F.when(F.col(target) == label, F.lit(float(value))) if code is None else code.when(F.col(target) == label, F.lit(float(value)))
    return df.withColumn(output or target, code)


def fill_missing(df: DataFrame, columns: Sequence[str], value: float = 0.0) -> DataFrame:
    """Fill nulls (and NaN) of ``columns`` with ``value``."""
    return df.na.fill(value, list(columns))


def _moments(df: DataFrame, columns: Sequence[str]) -> dict[str, dict[str, float | None]]:
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [
            F.avg(v).alias(f"m{i}"),
            F.stddev_samp(v).alias(f"s{i}"),
            F.stddev_pop(v).alias(f"p{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
        ]
    row = df.agg(*aggs).first()
    return {
        c: {"mean": row[f"m{i}"], "std": row[f"s{i}"], "pstd": row[f"p{i}"], "min": row[f"lo{i}"], "max": row[f"hi{i}"]}
        for i, c in enumerate(columns)
    }


def scaling_statistics(df: DataFrame, columns: Sequence[str]) -> dict[str, dict[str, float | None]]:
    """Mean, sample and population deviation, minimum and maximum per column (one scan)."""
    return _moments(df, columns)


def _apply(df: DataFrame, columns: Sequence[str], expression) -> DataFrame:
    replaced = {c: expression(c) for c in columns}
    return df.select(*[replaced[c].alias(c) if c in replaced else F.col(c) for c in df.columns])


def standardize(df: DataFrame, columns: Sequence[str], fit_on: DataFrame | None = None) -> DataFrame:
    """``(x - mean) / sample deviation``; constant columns are left unchanged.

    Statistics come from ``fit_on`` when given (to scale new data like the training data),
    otherwise from ``df`` itself. A single row has no sample deviation and gives null.
    """
    stats = scaling_statistics(fit_on if fit_on is not None else df, columns)

    def expression(c):
        s = stats[c]
        if s["min"] is not None and s["min"] == s["max"]:
            return F.col(c)
        if s["std"] is None or s["mean"] is None:
            return F.lit(None).cast("double")
        return (F.col(c).cast("double") - F.lit(s["mean"])) / F.lit(s["std"])

    return _apply(df, columns, expression)


def normalize(df: DataFrame, columns: Sequence[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Min-max scaling to [0, 1]; constant columns are left unchanged."""
    stats = scaling_statistics(fit_on if fit_on is not None else df, columns)

    def expression(c):
        s = stats[c]
        if s["min"] is None or s["min"] == s["max"]:
            return F.col(c)
        return (F.col(c).cast("double") - F.lit(s["min"])) / F.lit(s["max"] - s["min"])

    return _apply(df, columns, expression)


def zscore_population(df: DataFrame, columns: Sequence[str], fit_on: DataFrame | None = None) -> DataFrame:
    """``(x - mean) / population deviation``; a constant column becomes 0."""
    stats = scaling_statistics(fit_on if fit_on is not None else df, columns)

    def expression(c):
        s = stats[c]
        if s["pstd"] is None or s["pstd"] == 0 or (s["min"] is not None and s["min"] == s["max"]):
            return F.when(F.col(c).isNotNull(), F.lit(0.0))
        return (F.col(c).cast("double") - F.lit(s["mean"])) / F.lit(s["pstd"])

    return _apply(df, columns, expression)


def scaling_check(scaled: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Mean, sample deviation, minimum and maximum per column, as rows."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"m{i}").alias("mean"),
                F.col(f"s{i}").alias("std"),
                F.col(f"lo{i}").alias("min"),
                F.col(f"hi{i}").alias("max"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return scaled.agg(*aggs).select(F.inline(rows))


def _pearson(x: str, y: str):
    """Pearson r over rows where both are present; null for a constant column or < 2 rows."""
    sxy = F.regr_sxy(F.col(y).cast("double"), F.col(x).cast("double"))
    sxx = F.regr_sxx(F.col(y).cast("double"), F.col(x).cast("double"))
    syy = F.regr_syy(F.col(y).cast("double"), F.col(x).cast("double"))
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of ``columns`` (diagonal included), pairwise-complete.

    One pass computes every pair's moments as per-task matrix products (see
    ``shoplens.functions.moments``); the result names each pair by its columns.
    """
    columns = list(columns)
    spark = df.sparkSession
    names = spark.createDataFrame(list(enumerate(columns)), "position int, name string")
    moments = pairwise_moments(df, columns)
    return (
        moments.select("a", "b", pearson_from_moments(moments).alias("r"))
        .join(F.broadcast(names.withColumnRenamed("position", "a").withColumnRenamed("name", "feature_a")), "a")
        .join(F.broadcast(names.withColumnRenamed("position", "b").withColumnRenamed("name", "feature_b")), "b")
        .select("feature_a", "feature_b", "r")
    )


class MissingTarget(ValueError):
    """Raised when a table has no target column."""


def target_correlation(df: DataFrame, features: Sequence[str], target: str = DEFAULT_TARGET) -> DataFrame:
    """Absolute Pearson r of each feature with the encoded target, strongest first.

    The target itself is listed with 1.0.
    """
    if target not in df.columns:
        raise MissingTarget(f"no {target!r} column")
    encoded = encode_label(df, target, output=TARGET_CODE)
    aggs = [F.abs(_pearson(c, TARGET_CODE)).alias(f"a{i}") for i, c in enumerate(features)]
    rows = F.array(
        *[F.struct(F.lit(c).alias("feature"), F.col(f"a{i}").alias("abs_r")) for i, c in enumerate(features)],
        F.struct(F.lit(target).alias("feature"), F.lit(1.0).alias("abs_r")),
    )
    return encoded.agg(*aggs).select(F.inline(rows)).orderBy(F.col("abs_r").desc_nulls_last(), "feature")


# Bits of the 64-bit shuffle hash used for each refinement level of the exact split.
_LEVEL_SHIFTS = (52, 40, 28, 16, 0)


def split_dataset(df: DataFrame, key: str, ratio: float = 0.8, seed: int = 42, train: str = "train", validation: str = "validation") -> DataFrame:
    """Add ``split``: exactly ``floor(ratio * n)`` rows ``train``, the rest ``validation``.

    Rows are ordered by a seeded 64-bit hash of the key (ties by key), which depends on the
    seed and the key only, so the split is the same under any partitioning or row order.
    The cut is found without a global sort: count rows per hash prefix (at most 4,096
    groups), keep the prefix holding the cut, refine on the next bits, and finally read the
    few rows of the last prefix. Only those counts reach the driver.
    """
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    n = hashed.count()
    wanted = math.floor(ratio * n)
    if wanted <= 0:
        return hashed.withColumn("split", F.lit(validation)).drop("_h")
    if wanted >= n:
        return hashed.withColumn("split", F.lit(train)).drop("_h")
    scope = hashed
    below = 0
    cut = None
    for shift in _LEVEL_SHIFTS:
        prefix = F.shiftright(F.col("_h"), shift)
        counts = sorted((r["p"], r["c"]) for r in scope.groupBy(prefix.alias("p")).agg(F.count(F.lit(1)).alias("c")).collect())
        for p, c in counts:
            if below + c > wanted:
                scope = scope.where(prefix == F.lit(p))
                break
            below += c
        remaining = scope.count() if shift else 0
        if remaining <= 10_000 or shift == 0:
            rows = sorted((r["_h"], r[key]) for r in scope.select("_h", key).collect())
            cut = rows[wanted - below]
            break
    h, k = cut
    is_train = (F.col("_h") < F.lit(h)) | ((F.col("_h") == F.lit(h)) & (F.col(key) < F.lit(k)))
    return hashed.withColumn("split", F.when(is_train, F.lit(train)).otherwise(F.lit(validation))).drop("_h")

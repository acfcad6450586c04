"""Profiling and validation of labelled feature tables.

Every statistic is one wide aggregation over the table (one scan), reshaped to rows with
``inline`` so nothing but the final rows leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import CLASS_CODES

DEFAULT_KEY = "knight_id"
DEFAULT_TARGET = "knight"
CLASSES = tuple(CLASS_CODES)


def feature_columns(df: DataFrame, key: str = DEFAULT_KEY, target: str = DEFAULT_TARGET) -> list[str]:
    """Every column but the row key and the target, in table order."""
    return [c for c in df.columns if c not in (key, target)]


def is_class(target: str = DEFAULT_TARGET, classes: Sequence[str] = CLASSES):
    """True when the label is exactly one of ``classes`` (case and spaces matter)."""
    return F.col(target).isNotNull() & F.col(target).isin(list(classes))


def validation_checks(
    df: DataFrame,
    dataset: str,
    require_target: bool,
    key: str = DEFAULT_KEY,
    target: str = DEFAULT_TARGET,
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Four checks of one table: ``not_empty``, ``target_present``, ``known_classes`` (errors)
    and ``features_complete`` (warning), with the number of offending rows."""
    features = feature_columns(df, key, target)
    has_target = target in df.columns
    any_null = F.lit(False)
    for c in features:
        any_null = any_null | F.col(c).isNull()
    unknown = F.count_if(~is_class(target, classes)) if has_target else F.lit(0).cast("bigint")
    stats = df.agg(
        F.count(F.lit(1)).alias("rows"),
        unknown.alias("unknown"),
        F.count_if(any_null).alias("incomplete"),
    )

    def check(name: str, severity: str, passed, failing):
        return F.struct(
            F.lit(dataset).alias("dataset"),
            F.lit(name).alias("check"),
            F.lit(severity).alias("severity"),
            passed.alias("passed"),
            failing.cast("bigint").alias("failing_rows"),
        )

    rows = F.array(
        check("not_empty", "error", F.col("rows") > 0, F.lit(0)),
        check("target_present", "error", F.lit(has_target or not require_target), F.lit(0)),
        check("known_classes", "error", F.col("unknown") == 0, F.col("unknown")),
        check("features_complete", "warning", F.col("incomplete") == 0, F.col("incomplete")),
    )
    return stats.select(F.inline(rows))


def profile(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, Spark type name, row count and nulls."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    stats = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(field.name).alias("column"),
                F.lit(field.dataType.simpleString()).alias("dtype"),
                F.col("_rows").alias("rows"),
                F.col(f"_n{i}").alias("nulls"),
            )
            for i, field in enumerate(df.schema.fields)
        ]
    )
    return stats.select(F.inline(rows))


def class_distribution(df: DataFrame, target: str = DEFAULT_TARGET, by: Sequence[str] = ()) -> DataFrame:
    """Count and share of each non-null label value as stored, within each group of ``by`` if given."""
    counts = df.where(F.col(target).isNotNull()).groupBy(*by, F.col(target).alias("class")).agg(F.count(F.lit(1)).alias("count"))
    return counts.withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy(*by))).orderBy(
        *by, F.col("count").desc(), "class"
    )


def class_points(df: DataFrame, x: str, y: str, key: str = DEFAULT_KEY, target: str = DEFAULT_TARGET, classes: Sequence[str] = CLASSES) -> DataFrame:
    """Two features per labelled row, tagged with its class, nulls kept."""
    return df.where(is_class(target, classes)).select(
        key, F.col(target).alias("class"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")
    )


class MissingClass(ValueError):
    """Raised when a class asked for has no rows."""


def histograms(
    df: DataFrame,
    features: Sequence[str],
    group: str | None = None,
    groups: Sequence[str] | None = None,
    bins: int = 20,
) -> DataFrame:
    """Equal-width histograms per feature (and per group value when ``group`` is given).

    Each feature and group is binned over its own minimum and maximum; bin ``i`` holds
    ``lo + i*w <= x < lo + (i+1)*w`` and the maximum goes to the last bin; a constant
    range becomes ``lo - 0.5`` to ``hi + 0.5``. Nulls are left out, empty bins count 0.

    The table is unpivoted to ``(feature, group, value)``; the per-feature ranges are a
    table of ``features x groups`` rows whatever the data size, so it is broadcast.
    """
    group_col = F.col(group).alias("_group") if group else F.lit("").alias("_group")
    base = df.where(F.col(group).isin(list(groups))) if group and groups else df
    long = base.select(group_col, *[F.col(c).cast("double").alias(c) for c in features]).unpivot(
        "_group", list(features), "feature", "value"
    ).where(F.col("value").isNotNull())
    ranges = long.groupBy("feature", "_group").agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
    ranges = ranges.select(
        "feature",
        "_group",
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    if group and groups:
        present = {r["_group"] for r in ranges.select("_group").distinct().collect()}
        missing = [g for g in groups if g not in present]
        if missing:
            raise MissingClass(f"no rows for {missing}")
    binned = long.join(F.broadcast(ranges), ["feature", "_group"])
    guess = F.floor((F.col("value") - F.col("_lo")) / F.col("_w"))
    binned = binned.withColumn("_b", guess).withColumn(
        "_b",
        F.when(F.col("value") < F.col("_lo") + F.col("_b") * F.col("_w"), F.col("_b") - 1)
        .when(F.col("value") >= F.col("_lo") + (F.col("_b") + 1) * F.col("_w"), F.col("_b") + 1)
        .otherwise(F.col("_b")),
    ).withColumn("bin", F.least(F.greatest(F.col("_b"), F.lit(0)), F.lit(bins - 1)).cast("int"))
    counts = binned.groupBy("feature", "_group", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select("feature", "_group", "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, ["feature", "_group", "bin"], "left").select(
        "feature",
        F.col("_group").alias("class"),
        "bin",
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )
    out = out.orderBy("feature", "class", "bin")
    return out if group else out.drop("class")


def sorted_rows(df: DataFrame, order: Sequence[tuple[str, bool]]) -> DataFrame:
    """Rows ordered by ``(column, descending)`` pairs with nulls last when ascending and
    first when descending, the ordering SQL databases commonly default to."""
    return df.orderBy(*[F.col(c).desc_nulls_first() if desc else F.col(c).asc_nulls_last() for c, desc in order])


def preview(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order`` (a per-partition top-n, then a merge of n rows each)."""
    return df.orderBy(*order).limit(n)

"""Exact and approximate quantiles that stay distributed.

Spark's exact ``percentile`` merges every distinct value into one aggregation buffer, which
does not scale to one value per customer. Here the exact quantile is found by rank instead:

1. values are pre-aggregated to ``(column, value, rows)`` (map-side combine, so a value
   holding a third of all rows costs one row), for several columns at once;
2. each column's distinct values are cut into ranges at approximate quantiles and each
   range gets its own running count (a window partitioned by column and range, never a
   global window);
3. the small table of range sizes gives every range its starting rank;
4. only the rows holding the wanted ranks are fetched, and the value is interpolated
   linearly at position ``q * (n - 1)``, as pandas, NumPy and DuckDB do.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Distinct values per rank range (the rows of one window partition) and the most ranges used.
VALUES_PER_RANGE = 100_000
MAX_RANGES = 4096


def with_ranges(counts: DataFrame, distinct: Mapping[int, int]) -> DataFrame:
    """Add ``_range``, which cuts each column's values into ascending ranges of similar size.

    ``counts`` holds distinct values as ``(column, value, ...)`` with columns numbered from 0, and
    ``distinct`` says how many values each column has.
    """
    ranges = max(1, min(MAX_RANGES, max(distinct.values(), default=0) // VALUES_PER_RANGE + 1))
    cut_lists = {i: [] for i in distinct}
    if ranges > 1:
        fractions = [i / ranges for i in range(1, ranges)]
        for r in counts.groupBy("column").agg(F.percentile_approx("value", fractions, 10 * ranges).alias("cuts")).collect():
            if distinct[r["column"]] > VALUES_PER_RANGE:
                cut_lists[r["column"]] = sorted(set(float(c) for c in r["cuts"]))
    if not any(cut_lists.values()):
        return counts.withColumn("_range", F.lit(0))
    cut_map = F.create_map(*[x for i, cuts in cut_lists.items() for x in (F.lit(i), F.array(*[F.lit(c) for c in cuts]).cast("array<double>"))])
    return counts.withColumn("_range", F.size(F.filter(F.element_at(cut_map, F.col("column")), lambda c: c <= F.col("value"))))


def exact_quantiles_many(df: DataFrame, wanted: Mapping[str, Sequence[float]]) -> dict[str, dict[float, float | None]]:
    """Exact interpolated quantiles of several columns in shared passes.

    ``wanted`` maps a column to its probabilities; the result maps it to ``{q: value}``
    (``None`` for a column without non-null values). The columns are unpivoted to
    ``(column, value)`` and pre-aggregated per distinct value, so every later pass works
    on distinct values only: one pass for sizes and range cuts, one running-count window
    partitioned by (column, range), one fetch of the handful of rows holding wanted ranks.
    """
    names = list(wanted)
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(i).alias("column"), F.col(c).cast("double").alias("value")) for i, c in enumerate(names)])).alias("_v")
    ).select("_v.column", "_v.value").where(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = {
            r["column"]: r
            for r in counts.groupBy("column").agg(F.sum("rows").alias("n"), F.count(F.lit(1)).alias("distinct")).collect()
        }
        ranged = with_ranges(counts, {i: int(r["distinct"]) for i, r in stats.items()})
        running = Window.partitionBy("column", "_range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
        ranked = ranged.withColumn("_upto", F.sum("rows").over(running))
        sizes = sorted(
            (r["column"], r["_range"], int(r["size"]))
            for r in ranged.groupBy("column", "_range").agg(F.sum("rows").alias("size")).collect()
        )
        starts: dict[tuple[int, int], tuple[int, int]] = {}
        running_total: dict[int, int] = {}
        for column, range_id, size in sizes:
            first = running_total.get(column, 0)
            starts[(column, range_id)] = (first, first + size)
            running_total[column] = first + size

        targets: dict[tuple[int, int], tuple[int, int]] = {}
        for i, column in enumerate(names):
            n = int(stats[i]["n"]) if i in stats else 0
            for q in wanted[column]:
                if n == 0:
                    continue
                position = q * (n - 1)
                for rank in {math.floor(position), math.ceil(position)}:
                    for (col_id, range_id), (first, end) in starts.items():
                        if col_id == i and first <= rank < end:
                            targets[(i, rank)] = (range_id, rank - first)
        condition = F.lit(False)
        for (i, _), (range_id, local) in targets.items():
            condition = condition | (
                (F.col("column") == i) & (F.col("_range") == range_id) & (F.col("_upto") - F.col("rows") <= local) & (F.col("_upto") > local)
            )
        found = ranked.where(condition).select("column", "_range", "value", "rows", "_upto").collect()
        value_at: dict[tuple[int, int], float] = {}
        for (i, rank), (range_id, local) in targets.items():
            for row in found:
                if row["column"] == i and row["_range"] == range_id and row["_upto"] - row["rows"] <= local < row["_upto"]:
                    value_at[(i, rank)] = float(row["value"])

        result: dict[str, dict[float, float | None]] = {}
        for i, column in enumerate(names):
            n = int(stats[i]["n"]) if i in stats else 0
            result[column] = {}
            for q in wanted[column]:
                if n == 0:
                    result[column][q] = None
                    continue
                position = q * (n - 1)
                lo, hi = math.floor(position), math.ceil(position)
                low, high = value_at[(i, lo)], value_at[(i, hi)]
                result[column][q] = low + (high - low) * (position - lo)
        return result
    finally:
        counts.unpersist()


def distribution_distances(first: DataFrame, second: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact two-sample Kolmogorov-Smirnov distance of every column between two tables.

    It is the largest gap between the shares of values up to any number; nulls and NaN do not count,
    and a column without values in either table gives ``None``. Running counts over the merged
    distinct values are taken range by range, so no task sees a whole column.
    """

    def values(df: DataFrame, a: int, b: int) -> DataFrame:
        named = [F.struct(F.lit(i).alias("column"), F.col(c).cast("double").alias("value")) for i, c in enumerate(columns)]
        held = df.select(F.explode(F.array(*named)).alias("_v")).select("_v.*").where("value IS NOT NULL AND NOT isnan(value)")
        return held.select("*", F.lit(a).alias("a"), F.lit(b).alias("b"))

    both = values(first, 1, 0).union(values(second, 0, 1))
    counts = both.groupBy("column", "value").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        totals = counts.groupBy("column").agg(F.count(F.lit(1)).alias("distinct"), F.sum("a").alias("all_a"), F.sum("b").alias("all_b")).collect()
        ranged = with_ranges(counts, {r["column"]: r["distinct"] for r in totals})
        earlier = Window.partitionBy("column").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        starts = ranged.groupBy("column", "_range").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
        starts = starts.select("column", "_range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in "ab"])
        running = Window.partitionBy("column", "_range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
        summed = ranged.select("column", "_range", *[F.sum(c).over(running).alias(f"upto_{c}") for c in "ab"])
        sizes = first.sparkSession.createDataFrame([tuple(r) for r in totals], "column int, distinct long, all_a long, all_b long")
        # At most MAX_RANGES rows a column.
        placed = summed.join(F.broadcast(starts), ["column", "_range"]).join(F.broadcast(sizes), "column").where("all_a > 0 AND all_b > 0")
        gap = F.abs((F.col("before_a") + F.col("upto_a")) / F.col("all_a") - (F.col("before_b") + F.col("upto_b")) / F.col("all_b"))
        found = {r["column"]: r["distance"] for r in placed.groupBy("column").agg(F.max(gap).alias("distance")).collect()}
        return {c: found.get(i) for i, c in enumerate(columns)}
    finally:
        counts.unpersist()


def exact_quantiles(df: DataFrame, column: str, probabilities: Sequence[float]) -> dict[float, float | None]:
    """Exact linearly interpolated quantiles of one column (nulls ignored): ``{q: value}``."""
    return exact_quantiles_many(df, {column: list(probabilities)})[column]


def approx_quantiles(df: DataFrame, column: str, probabilities: Sequence[float], relative_error: float = 0.001) -> dict[float, float | None]:
    """Quantiles from Spark's mergeable sketch, in one pass with bounded memory.

    Each result is an actual value of the column whose rank is within ``relative_error * n``
    of the exact rank.
    """
    accuracy = int(math.ceil(1.0 / relative_error))
    row = df.agg(F.percentile_approx(F.col(column).cast("double"), list(probabilities), accuracy).alias("q")).first()
    values = row["q"]
    if values is None:
        return {q: None for q in probabilities}
    return {q: (None if v is None else float(v)) for q, v in zip(probabilities, values)}


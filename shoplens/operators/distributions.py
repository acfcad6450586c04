"""Price distributions: summary statistics, box plots, main range and buyer buckets.

Quantiles are exact and linearly interpolated (see ``shoplens.functions.quantiles``); only a
handful of scalars reach the driver, and the row-level filters that use them are pushed
into the scan as literals.
"""

from __future__ import annotations

from collections.abc import Sequence
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.quantiles import approx_quantiles, exact_quantiles

MONEY = "decimal(20,2)"

# Bucket edges of the purchase-count and total-spend charts; the last range is open.
FREQUENCY_EDGES = (0, 10, 20, 30, 40)
SPENDING_EDGES = (0, 50, 100, 150, 200)

BOX_SCHEMA = "q1 double, median double, q3 double, whisker_low double, whisker_high double, outliers bigint"


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def describe_prices(priced: DataFrame, column: str = "price") -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles of a price column."""
    value = F.col(column).cast("double")
    stats = priced.where(F.col(column).isNotNull()).agg(
        F.count(F.lit(1)).alias("count"),
        (F.sum(F.col(column)).cast("double") / F.count(F.lit(1))).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    ).first()
    q = exact_quantiles(priced, column, [0.25, 0.5, 0.75])
    row = (int(stats["count"]), stats["mean"], stats["std"], stats["min"], q[0.25], q[0.5], q[0.75], stats["max"])
    return _spark(priced).createDataFrame(
        [row], "count bigint, mean double, std double, min double, q1 double, median double, q3 double, max double"
    )


def box_fences(values: DataFrame, column: str) -> tuple[float | None, float | None, float | None, float | None, float | None]:
    """Quartiles and the 1.5 IQR fences: ``(q1, median, q3, lower_fence, upper_fence)``."""
    q = exact_quantiles(values, column, [0.25, 0.5, 0.75])
    q1, median, q3 = q[0.25], q[0.5], q[0.75]
    if q1 is None:
        return None, None, None, None, None
    iqr = q3 - q1
    # Rounding takes off binary noise, so that a price exactly on a fence stays inside.
    return q1, median, q3, round(q1 - 1.5 * iqr, 9), round(q3 + 1.5 * iqr, 9)


def box_stats(values: DataFrame, column: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of a box plot over ``column``.

    Whiskers are the most extreme values within the fences, never inside the box; values
    strictly beyond a fence are outliers.
    """
    q1, median, q3, low, high = box_fences(values, column)
    spark = _spark(values)
    if q1 is None:
        return spark.createDataFrame([(None, None, None, None, None, 0)], BOX_SCHEMA)
    v = F.col(column).cast("double")
    row = values.where(F.col(column).isNotNull()).agg(
        F.min(F.when(v >= F.lit(low), v)).alias("inside_low"),
        F.max(F.when(v <= F.lit(high), v)).alias("inside_high"),
        F.count_if((v < F.lit(low)) | (v > F.lit(high))).alias("outliers"),
    ).first()
    whisker_low = min(q1, row["inside_low"]) if row["inside_low"] is not None else q1
    whisker_high = max(q3, row["inside_high"]) if row["inside_high"] is not None else q3
    return spark.createDataFrame([(q1, median, q3, whisker_low, whisker_high, int(row["outliers"]))], BOX_SCHEMA)


def price_outliers(priced: DataFrame, column: str = "price") -> DataFrame:
    """Purchase rows whose price lies strictly outside the box-plot fences."""
    _, _, _, low, high = box_fences(priced, column)
    if low is None:
        return priced.select("event_time", "user_id", "product_id", column).limit(0)
    v = F.col(column).cast("double")
    return priced.where((v < F.lit(low)) | (v > F.lit(high))).select("event_time", "user_id", "product_id", column)


def main_range(values: DataFrame, column: str = "price") -> DataFrame:
    """The bulk of the values: ``max(q1 - 1.5 IQR, min)`` to ``min(q3 + 1.5 IQR, p95)``."""
    q = exact_quantiles(values, column, [0.25, 0.75, 0.95])
    low_value = values.agg(F.min(F.col(column).cast("double")).alias("m")).first()["m"]
    spark = _spark(values)
    if q[0.25] is None:
        return spark.createDataFrame([(None, None)], "lower double, upper double")
    iqr = q[0.75] - q[0.25]
    lower = max(q[0.25] - 1.5 * iqr, low_value)
    upper = min(q[0.75] + 1.5 * iqr, q[0.95])
    return spark.createDataFrame([(lower, upper)], "lower double, upper double")


def average_basket(priced: DataFrame) -> DataFrame:
    """Mean purchased item price per buyer (sessions play no part)."""
    return priced.groupBy("user_id").agg(
        (F.sum("price").cast("double") / F.count(F.lit(1))).alias("avg_basket_price")
    )


def approx_price_quartiles(priced: DataFrame, column: str = "price", relative_error: float = 0.001) -> DataFrame:
    """Quartiles from a mergeable quantile sketch: one pass, bounded memory, actual values."""
    q = approx_quantiles(priced, column, [0.25, 0.5, 0.75], relative_error)
    return _spark(priced).createDataFrame([(q[0.25], q[0.5], q[0.75])], "q1 double, median double, q3 double")


def _bucket_labels(edges: Sequence[float]) -> list[str]:
    labels = [f"{edges[i]}-{edges[i + 1]}" for i in range(len(edges) - 1)]
    return labels + [f"{edges[-1]}+"]


def bucket_counts(per_buyer: DataFrame, column: str, edges: Sequence[float]) -> DataFrame:
    """Buyers per half-open range ``[edge_i, edge_i+1)``, last range open; empty ranges give 0.

    ``per_buyer`` has one row per buyer. The bucket list is a tiny generated table that is
    joined to the aggregated counts, so every range appears in order.
    """
    value = F.col(column)
    index = F.lit(None).cast("int")
    for i, edge in enumerate(edges):
        inside = value >= F.lit(edge)
        if i + 1 < len(edges):
            inside = inside & (value < F.lit(edges[i + 1]))
        index = F.when(inside, F.lit(i)).otherwise(index)
    counts = per_buyer.groupBy(index.alias("bucket_index")).agg(F.count(F.lit(1)).alias("customers"))
    labels = _bucket_labels(edges)
    buckets = _spark(per_buyer).createDataFrame(list(enumerate(labels)), "bucket_index int, bucket string")
    return (
        buckets.join(F.broadcast(counts), "bucket_index", "left")
        .select("bucket_index", "bucket", F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"))
        .orderBy("bucket_index")
    )


def frequency_buckets(positive: DataFrame, edges: Sequence[int] = FREQUENCY_EDGES) -> DataFrame:
    """Buyers by number of positive purchase rows, in ranges 0-10, 10-20, ..., 40+."""
    per_buyer = positive.groupBy("user_id").agg(F.count(F.lit(1)).alias("purchases"))
    return bucket_counts(per_buyer, "purchases", edges)


def spending_buckets(positive: DataFrame, edges: Sequence[int] = SPENDING_EDGES) -> DataFrame:
    """Buyers by exact total spend, in ranges 0-50, 50-100, ..., 200+."""
    per_buyer = positive.groupBy("user_id").agg(F.sum("price").cast(MONEY).alias("spend"))
    return bucket_counts(per_buyer, "spend", edges)

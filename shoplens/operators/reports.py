"""Event mix, conversion and sales series reports.

All reports aggregate with built-in functions, so Spark combines partial aggregates on the
map side before the shuffle; a hot product or a robot-like shopper costs one partial row
per task, not one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import CART, PERIOD_START, PURCHASE, VIEW

MONEY = "decimal(20,2)"

# Accuracy of the daily sketches: buyers within about 1%, price ranks within about half a percent.
BUYER_SKETCH_BITS = 14
PRICE_SKETCH_SIZE = 800


def event_distribution(events: DataFrame) -> DataFrame:
    """Rows per raw event type with their share of all rows, largest first.

    A null type and a literal ``unknown`` are separate groups that are both labelled
    ``unknown``.
    """
    return event_mix_from_counts(events.groupBy("event_type").agg(F.count(F.lit(1)).alias("count")))


def event_mix_from_counts(counts: DataFrame) -> DataFrame:
    """Label and share of per-type counts ``(event_type, count)``, largest first.

    The share uses a window over the handful of aggregated rows only.
    """
    everything = Window.partitionBy()
    return (
        counts.select(
            F.coalesce(F.col("event_type"), F.lit("unknown")).alias("action"),
            F.col("count").cast("bigint").alias("count"),
            (F.lit(100.0) * F.col("count") / F.sum("count").over(everything)).alias("pct"),
            F.col("event_type"),
        )
        .orderBy(F.col("count").desc(), F.col("action"), F.col("event_type").asc_nulls_first())
        .drop("event_type")
    )


def conversion_rates(events: DataFrame, steps: Sequence[tuple[str, str]] = ((VIEW, CART), (CART, PURCHASE), (VIEW, PURCHASE))) -> DataFrame:
    """Event-count ratios between funnel steps, in percent (not a per-user funnel).

    One pass counts every step; a rate is null when its denominator is 0.
    """
    names = sorted({name for pair in steps for name in pair})
    counts = events.agg(*[F.count_if(F.col("event_type") == name).alias(name) for name in names])
    rows = F.array(
        *[
            F.struct(
                F.lit(a).alias("from_step"),
                F.lit(b).alias("to_step"),
                F.try_divide(F.lit(100.0) * F.col(b), F.col(a).cast("double")).alias("pct"),
            )
            for a, b in steps
        ]
    )
    return counts.select(F.inline(rows))


def purchase_totals(purchases: DataFrame) -> DataFrame:
    """Purchase rows, exact revenue (0 when there is none) and distinct buyers."""
    return purchases.agg(
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum("price"), F.lit(0)).cast(MONEY).alias("total_sales"),
        F.count_distinct("user_id").alias("customers"),
    )


def daily_customers(calendar_rows: DataFrame) -> DataFrame:
    """Exact distinct buyers per day that has purchases."""
    return calendar_rows.groupBy("date").agg(F.count_distinct("user_id").alias("customers")).orderBy("date")


def approx_daily_customers(calendar_rows: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Distinct buyers per day from a HyperLogLog++ sketch with fixed memory per day."""
    return (
        calendar_rows.groupBy("date")
        .agg(F.approx_count_distinct("user_id", rsd=relative_sd).alias("customers"))
        .orderBy("date")
    )


def monthly_sales(calendar_rows: DataFrame) -> DataFrame:
    """Exact revenue per calendar month, with a short month label and the sum in millions."""
    return (
        calendar_rows.groupBy("month")
        .agg(F.coalesce(F.sum("price"), F.lit(0)).cast(MONEY).alias("sales"))
        .select(
            "month",
            F.date_format("month", "MMM").alias("label"),
            "sales",
            (F.col("sales").cast("double") / F.lit(1_000_000.0)).alias("sales_millions"),
        )
        .orderBy("month")
    )


def daily_spend_per_customer(calendar_rows: DataFrame) -> DataFrame:
    """Each day's revenue divided by its distinct buyers (not the mean price)."""
    return (
        calendar_rows.groupBy("date")
        .agg(
            F.coalesce(F.sum("price"), F.lit(0)).cast(MONEY).alias("sales"),
            F.count_distinct("user_id").alias("customers"),
        )
        .withColumn("avg_spend", F.try_divide(F.col("sales").cast("double"), F.col("customers").cast("double")))
        .orderBy("date")
    )


def _group_name(column: str | Column) -> Column:
    """Lower case without surrounding white space; ``unknown`` if nothing is left."""
    name = F.lower(F.regexp_replace(column, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    return F.when(name != "", name).otherwise("unknown")


def category_brand_sales(purchases: DataFrame) -> DataFrame:
    """Purchases, distinct buyers and revenue per main category and brand, with the share of all revenue.

    The main category is the part of ``category_code`` before its first dot.
    """
    groups = purchases.groupBy(_group_name(F.substring_index("category_code", ".", 1)).alias("category"), _group_name("brand").alias("brand"))
    sales = groups.agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("user_id").alias("buyers"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
    )
    everything = F.sum("revenue").over(Window.partitionBy()).cast("double")
    return sales.withColumn("revenue_pct", F.try_divide(100 * F.col("revenue").cast("double"), everything))


def daily_summaries(purchases: DataFrame) -> DataFrame:
    """One small row per day that longer periods can be answered from.

    Distinct buyers and prices are kept as sketches, which merge: 16 KB and about 10 KB a day at most,
    however many purchases there are.
    """
    return purchases.groupBy("date").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum("price"), F.lit(0)).cast(MONEY).alias("sales"),
        F.count("price").alias("prices"),
        F.hll_sketch_agg("user_id", BUYER_SKETCH_BITS).alias("buyer_sketch"),
        F.kll_sketch_agg_double(F.col("price").cast("double"), PRICE_SKETCH_SIZE).alias("price_sketch"),
    )


def period_sales_summary(daily: DataFrame, first_day: dt.date = PERIOD_START.date()) -> DataFrame:
    """Purchases, revenue, estimated buyers and price quartiles per day, week, month and in total.

    ``daily`` holds ``daily_summaries``. Weeks start on Monday, the total on ``first_day``. Quartiles are
    prices that occur; their ranks are within about half a percent.
    """
    starts = {"day": F.col("date"), "week": F.trunc("date", "week"), "month": F.trunc("date", "month"), "total": F.lit(first_day)}
    periods = F.array(*[F.struct(F.lit(name).alias("period"), start.alias("start")) for name, start in starts.items()])
    merged = daily.select(F.inline(periods), "purchases", "sales", "prices", "buyer_sketch", "price_sketch").groupBy("period", "start").agg(
        F.sum("purchases").alias("purchases"),
        F.sum("sales").cast(MONEY).alias("sales"),
        F.hll_sketch_estimate(F.hll_union_agg("buyer_sketch")).alias("customers"),
        F.sum("prices").alias("prices"),
        F.kll_merge_agg_double("price_sketch", PRICE_SKETCH_SIZE).alias("price_sketch"),
    )
    quartiles = [F.when(F.col("prices") > 0, F.kll_sketch_get_quantile_double("price_sketch", F.lit(q))).alias(name) for name, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))]
    return merged.select("period", "start", "purchases", "sales", "customers", *quartiles)

"""Visits, carts, baskets and returning buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import PURCHASE
from shoplens.functions.time import utc_date

MONEY = "decimal(20,2)"
STEPS = {"view": "viewed", "cart": "carted", PURCHASE: "purchased"}


def session_flags(events: DataFrame) -> DataFrame:
    """One row per visit: whether it has a view, a cart and a purchase event."""
    reached = (F.coalesce(F.max(F.col("event_type") == step), F.lit(False)).alias(flag) for step, flag in STEPS.items())
    return events.where(F.col("user_session").isNotNull()).groupBy("user_session").agg(*reached)


def session_funnel(flags: DataFrame) -> DataFrame:
    """Visits per step and their share of all visits; the share is null without visits."""
    counts = flags.agg(F.count(F.lit(1)).alias("all"), *(F.count_if(flag).alias(flag) for flag in STEPS.values()))
    steps = F.array(*(F.struct(F.lit(step).alias("step"), F.col(flag).alias("sessions")) for step, flag in STEPS.items()))
    return counts.select("all", F.explode(steps).alias("s")).select("s.step", "s.sessions", F.try_divide(100.0 * F.col("s.sessions"), F.col("all")).alias("pct"))


def tertile_limits(buyers: DataFrame, column: str) -> tuple:
    """Smallest values that a third and two thirds of the buyers do not exceed; null without buyers.

    Buyers are first counted per value, so the running total covers distinct values only.
    """
    counts = buyers.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    running = counts.select(column, F.sum("n").over(Window.orderBy(column)).alias("upto"), F.sum("n").over(Window.partitionBy()).alias("all"))
    return tuple(running.agg(*(F.min(F.when(3 * F.col("upto") >= third * F.col("all"), F.col(column))) for third in (1, 2))).first())


def value_matrix(buyers: DataFrame, recency: str, frequency: str, spend: str) -> DataFrame:
    """Buyers and their spend per pair of recency and frequency tertiles, empty cells included."""
    placed = buyers
    for column, tertile in ((recency, "recency_tertile"), (frequency, "frequency_tertile")):
        low, high = tertile_limits(buyers, column)
        placed = placed.withColumn(tertile, F.when(F.col(column) <= F.lit(low), 1).when(F.col(column) <= F.lit(high), 2).otherwise(3))
    cells = placed.groupBy("recency_tertile", "frequency_tertile").agg(F.count(F.lit(1)).alias("buyers"), F.sum(spend).alias("revenue"))
    thirds = F.array(F.lit(1), F.lit(2), F.lit(3))
    grid = buyers.sparkSession.range(1).select(F.explode(thirds).alias("recency_tertile")).select("recency_tertile", F.explode(thirds).alias("frequency_tertile"))
    joined = grid.join(cells, ["recency_tertile", "frequency_tertile"], "left")
    return joined.select("recency_tertile", "frequency_tertile", F.coalesce("buyers", F.lit(0)).alias("buyers"), F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"))


def cohort_retention(positive: DataFrame) -> DataFrame:
    """Buyers and revenue per month of first purchase and months since then."""
    monthly = positive.groupBy("user_id", F.trunc(utc_date("event_time"), "month").alias("month")).agg(F.sum("price").alias("spend"))
    placed = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    since = (12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")).cast("int")
    cells = placed.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("buyers"), F.sum("spend").cast(MONEY).alias("revenue"))
    # Every buyer of a cohort buys in its first month. One row per cohort and month is left here.
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_month"))
    return cells.withColumn("retention_pct", 100.0 * F.col("buyers") / everyone)


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Products that a shopper put in the cart after last removing or buying them."""
    carted = F.max(F.when(F.col("event_type") == "cart", F.struct("event_time", "price")))
    settled = F.max(F.when(F.col("event_type").isin("remove_from_cart", PURCHASE), F.col("event_time")))
    last = events.groupBy("user_id", "product_id").agg(carted.alias("cart"), settled.alias("settled"))
    left = last.where(F.col("cart").isNotNull() & (F.col("settled").isNull() | (F.col("cart.event_time") > F.col("settled"))))
    return left.select("user_id", "product_id", F.col("cart.event_time").alias("carted_at"), "cart.price")


def bought_together(events: DataFrame) -> DataFrame:
    """Pairs of products bought in the same visit, with confidence and lift.

    The pairs of a basket are formed from its distinct products, so the work follows basket
    sizes and a popular product meets only the products bought with it.
    """
    lines = events.where((F.col("event_type") == PURCHASE) & F.col("user_session").isNotNull()).select("user_session", "product_id").distinct()
    totals = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    baskets = lines.select("user_session").distinct().agg(F.count(F.lit(1)).alias("all"))
    other = lines.select("user_session", F.col("product_id").alias("other_product_id"))
    pairs = lines.join(other, "user_session").where("product_id != other_product_id").groupBy("product_id", "other_product_id").agg(F.count(F.lit(1)).alias("baskets"))
    sized = pairs.join(totals, "product_id").join(totals.select(F.col("product_id").alias("other_product_id"), F.col("n").alias("other_n")), "other_product_id")
    confidence = F.col("baskets") / F.col("n")
    # One row with the number of baskets.
    return sized.join(F.broadcast(baskets)).select("product_id", "other_product_id", "baskets", confidence.alias("confidence"), (F.col("baskets") * F.col("all") / (F.col("n") * F.col("other_n"))).alias("lift"))

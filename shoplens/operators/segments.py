"""Buyer features and rule-based customer segments.

The features are one ``groupBy(user_id)`` over positive purchases; every aggregate is
partial-aggregated on the map side, so robot-like shoppers do not create a straggler task.
The segment thresholds are seven exact quantiles over buyers, computed once and applied
as literals in a single ``CASE`` expression.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import DEFAULT_AS_OF
from shoplens.functions.quantiles import approx_quantiles, exact_quantiles_many
from shoplens.functions.time import utc_date

MONEY = "decimal(20,2)"

# Segment labels in rule order; the first matching rule wins.
PLATINUM, GOLD, SILVER, NEW, INACTIVE, REGULAR = (
    "Platinum Customer",
    "Gold Customer",
    "Silver Customer",
    "New Customer",
    "Inactive Customer",
    "Regular Customer",
)


def customer_features(positive: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency, spend and activity per buyer.

    ``as_of`` is the day recency is counted from; it shifts only the last column.
    """
    day = utc_date("event_time")
    return (
        positive.groupBy(F.col("user_id").alias("customer_id"))
        .agg(
            F.count(F.lit(1)).alias("total_purchases"),
            F.sum("price").cast(MONEY).alias("total_spent"),
            F.min(day).alias("first_purchase_date"),
            F.max(day).alias("last_purchase_date"),
            F.count_distinct(day).alias("active_days"),
        )
        .select(
            "customer_id",
            "total_purchases",
            "total_spent",
            (F.col("total_spent").cast("double") / F.col("total_purchases")).alias("avg_purchase_value"),
            "first_purchase_date",
            "last_purchase_date",
            (F.datediff("last_purchase_date", "first_purchase_date") + 1).alias("customer_lifespan_days"),
            "active_days",
            F.datediff(F.lit(as_of), F.col("last_purchase_date")).alias("days_since_last_purchase"),
        )
    )


def with_engagement(features: DataFrame) -> DataFrame:
    """Add ``engagement_rate`` (active days over lifespan) and ``purchase_intensity``
    (purchases per active day), with the fallbacks for empty spans."""
    return features.withColumn(
        "engagement_rate",
        F.when(F.col("customer_lifespan_days") > 0, F.col("active_days") / F.col("customer_lifespan_days")).otherwise(F.lit(1.0)),
    ).withColumn(
        "purchase_intensity",
        F.when(F.col("active_days") > 0, F.col("total_purchases") / F.col("active_days")).otherwise(
            F.col("total_purchases").cast("double")
        ),
    )


@dataclass(frozen=True)
class SegmentThresholds:
    """The seven buyer quantiles the segment rules compare against."""

    spend_p50: float
    spend_p80: float
    freq_p30: float
    freq_p50: float
    freq_p80: float
    recency_p20: float
    recency_p80: float

    def as_row(self) -> tuple:
        return (self.spend_p50, self.spend_p80, self.freq_p30, self.freq_p50, self.freq_p80, self.recency_p20, self.recency_p80)


THRESHOLD_SCHEMA = (
    "spend_p50 double, spend_p80 double, freq_p30 double, freq_p50 double, freq_p80 double, "
    "recency_p20 double, recency_p80 double"
)


def segment_thresholds(features: DataFrame) -> SegmentThresholds:
    """Exact interpolated quantiles over buyers of spend, purchase count and recency."""
    q = exact_quantiles_many(
        features, {"total_spent": [0.5, 0.8], "total_purchases": [0.3, 0.5, 0.8], "days_since_last_purchase": [0.2, 0.8]}
    )
    spend, freq, recency = q["total_spent"], q["total_purchases"], q["days_since_last_purchase"]
    return SegmentThresholds(spend[0.5], spend[0.8], freq[0.3], freq[0.5], freq[0.8], recency[0.2], recency[0.8])


def approx_segment_thresholds(features: DataFrame, relative_error: float = 0.001) -> SegmentThresholds:
    """The same seven quantiles from mergeable sketches: one pass per column, bounded memory."""
    spend = approx_quantiles(features, "total_spent", [0.5, 0.8], relative_error)
    freq = approx_quantiles(features, "total_purchases", [0.3, 0.5, 0.8], relative_error)
    recency = approx_quantiles(features, "days_since_last_purchase", [0.2, 0.8], relative_error)
    return SegmentThresholds(spend[0.5], spend[0.8], freq[0.3], freq[0.5], freq[0.8], recency[0.2], recency[0.8])


def segment_expression(t: SegmentThresholds) -> F.Column:
    """The six ordered segment rules as one expression over spend, frequency and recency."""
    s = F.col("total_spent").cast("double")
    f = F.col("total_purchases").cast("double")
    r = F.col("days_since_last_purchase").cast("double")
    return (
        F.when((s >= t.spend_p80) & (f >= t.freq_p80) & (r <= t.recency_p20), F.lit(PLATINUM))
        .when(((s >= t.spend_p80) | (f >= t.freq_p80)) & (r <= t.recency_p80), F.lit(GOLD))
        .when((s >= t.spend_p50) & (f >= t.freq_p50), F.lit(SILVER))
        .when((f <= t.freq_p30) & (r <= t.recency_p20), F.lit(NEW))
        .when(r >= t.recency_p80, F.lit(INACTIVE))
        .otherwise(F.lit(REGULAR))
    )


def assign_segments(features: DataFrame, thresholds: SegmentThresholds | None = None) -> DataFrame:
    """Add ``customer_segment``; thresholds are computed from ``features`` unless given."""
    t = thresholds or segment_thresholds(features)
    if t.spend_p50 is None:
        return features.withColumn("customer_segment", F.lit(None).cast("string"))
    return features.withColumn("customer_segment", segment_expression(t))


def segment_distribution(segmented: DataFrame) -> DataFrame:
    """Buyers and share per segment, largest first."""
    counts = segmented.groupBy(F.col("customer_segment").alias("segment")).agg(F.count(F.lit(1)).alias("customers"))
    return counts.withColumn(
        "pct", F.lit(100.0) * F.col("customers") / F.sum("customers").over(Window.partitionBy())
    ).orderBy(F.col("customers").desc(), "segment")


def segment_metrics(segmented: DataFrame) -> DataFrame:
    """Per segment: buyers and unrounded means of spend, purchases and recency."""
    return segmented.groupBy(F.col("customer_segment").alias("segment")).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(F.col("total_spent").cast("double")).alias("avg_spent"),
        F.avg("total_purchases").cast("double").alias("avg_purchases"),
        F.avg("days_since_last_purchase").cast("double").alias("avg_recency"),
    ).orderBy("segment")


def segmentation_report(segmented: DataFrame, campaigns: DataFrame, default_label: str = "default") -> DataFrame:
    """Per segment: size, revenue, six behaviour means, shares and the campaign to run.

    ``segmented`` carries the engagement columns. ``campaigns`` maps ``segment_label`` to
    ``campaign``; a segment without its own row takes the ``default_label`` campaign.
    """
    report = segmented.groupBy(F.col("customer_segment").alias("segment")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_spent").cast(MONEY).alias("revenue"),
        F.avg(F.col("total_spent").cast("double")).alias("avg_spent"),
        F.avg("total_purchases").cast("double").alias("avg_purchases"),
        F.avg("avg_purchase_value").alias("avg_purchase_value"),
        F.avg("days_since_last_purchase").cast("double").alias("avg_recency"),
        F.avg("engagement_rate").alias("avg_engagement"),
        F.avg("purchase_intensity").alias("avg_intensity"),
    )
    everything = Window.partitionBy()
    report = report.withColumn(
        "customer_pct", F.lit(100.0) * F.col("customers") / F.sum("customers").over(everything)
    ).withColumn(
        "revenue_pct",
        F.try_divide(F.lit(100.0) * F.col("revenue").cast("double"), F.sum(F.col("revenue").cast("double")).over(everything)),
    )
    own = campaigns.select(F.col("segment_label").alias("segment"), F.col("campaign").alias("own_campaign"))
    fallback = campaigns.where(F.col("segment_label") == default_label).select("campaign").first()
    default_campaign = F.lit(fallback["campaign"] if fallback else None).cast("string")
    return (
        report.join(own, "segment", "left")
        .select(
            "segment", "customers", "revenue", "avg_spent", "avg_purchases", "avg_purchase_value", "avg_recency",
            "avg_engagement", "avg_intensity", "customer_pct", "revenue_pct",
            F.coalesce(F.col("own_campaign"), default_campaign).alias("campaign"),
        )
        .orderBy(F.col("customers").desc(), "segment")
    )


def recency_frequency_points(segmented: DataFrame) -> DataFrame:
    """Per buyer: segment, recency in 30-day months and purchase count."""
    return segmented.select(
        "customer_id",
        F.col("customer_segment").alias("segment"),
        (F.col("days_since_last_purchase") / F.lit(30.0)).alias("recency_months"),
        F.col("total_purchases").alias("frequency"),
    )


def top_customers_by_spend(features: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` buyers with the highest spend, ties by lower id.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by a merge of at most
    ``n`` rows per partition; the final rank is numbered over those ``n`` rows only.
    """
    order = [F.col("total_spent").desc(), F.col("customer_id").asc()]
    top = features.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_id",
        "total_spent",
        "total_purchases",
    ).orderBy("rank")

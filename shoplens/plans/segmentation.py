"""Buyer segmentation jobs over the event table.

The per-buyer features are computed once per job, written to the checkpoint folder, and
then feed the thresholds, the segment rules and every report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplens.functions.columns import DEFAULT_AS_OF
from shoplens.functions.materialize import materialize
from shoplens.operators import segments
from shoplens.operators.purchases import positive_purchases
from shoplens.sources.catalog import replace_table
from shoplens.tables import SEGMENT_CAMPAIGNS, SHOP_EVENTS, read_table

SEGMENTED_TABLE = "segmented_customers"


def buyer_features(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Materialised per-buyer features with engagement columns."""
    events = read_table(spark, data_dir, SHOP_EVENTS).select("event_time", "event_type", "price", "user_id")
    features = segments.with_engagement(segments.customer_features(positive_purchases(events), as_of))
    return materialize(features)


def segmented_buyers(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per-buyer features with their rule-based segment."""
    return segments.assign_segments(buyer_features(spark, data_dir, as_of))


def _segmented(spark: SparkSession, data_dir: str, buyers: DataFrame | None) -> DataFrame:
    """The stored buyer table if there is one, else segments computed from the events."""
    return segmented_buyers(spark, data_dir) if buyers is None else buyers


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency, spend and activity per buyer."""
    events = read_table(spark, data_dir, SHOP_EVENTS).select("event_time", "event_type", "price", "user_id")
    return segments.customer_features(positive_purchases(events))


def customer_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement rate and purchase intensity per buyer."""
    return segments.with_engagement(customer_features(spark, data_dir)).select(
        "customer_id", "engagement_rate", "purchase_intensity"
    )


def segment_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven exact buyer quantiles of the segment rules."""
    t = segments.segment_thresholds(buyer_features(spark, data_dir))
    return spark.createDataFrame([t.as_row()], segments.THRESHOLD_SCHEMA)


def approx_segment_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven buyer quantiles from bounded-memory sketches."""
    t = segments.approx_segment_thresholds(buyer_features(spark, data_dir))
    return spark.createDataFrame([t.as_row()], segments.THRESHOLD_SCHEMA)


def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each buyer's segment."""
    return segmented_buyers(spark, data_dir).select("customer_id", "customer_segment")


def segment_distribution(spark: SparkSession, data_dir: str, buyers: DataFrame | None = None) -> DataFrame:
    """Buyers and share per segment; ``buyers`` may be the stored buyer table."""
    return segments.segment_distribution(_segmented(spark, data_dir, buyers))


def segment_metrics(spark: SparkSession, data_dir: str, buyers: DataFrame | None = None) -> DataFrame:
    """Per-segment means of spend, purchases and recency; ``buyers`` may be the stored buyer table."""
    return segments.segment_metrics(_segmented(spark, data_dir, buyers))


def customer_segmentation_report(spark: SparkSession, data_dir: str, buyers: DataFrame | None = None) -> DataFrame:
    """The segmentation report with campaigns.

    ``buyers`` may be the stored buyer table. Without it, the buyers are computed from the events and
    kept with their segment in the table ``segmented_customers``.
    """
    if buyers is None:
        buyers = replace_table(segmented_buyers(spark, data_dir), SEGMENTED_TABLE, sort_by=["customer_id"])
    return segments.segmentation_report(buyers, read_table(spark, data_dir, SEGMENT_CAMPAIGNS))


def recency_frequency_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-buyer recency in months, purchase count and segment."""
    return segments.recency_frequency_points(segmented_buyers(spark, data_dir))


def top_customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten buyers with the highest spend."""
    return segments.top_customers_by_spend(customer_features(spark, data_dir))


_FEATURES = """
WITH p AS (SELECT user_id, price, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS d
           FROM shop_events WHERE event_type = 'purchase' AND price > 0)
SELECT user_id AS customer_id, count(*) AS total_purchases, CAST(sum(price) AS DECIMAL(20,2)) AS total_spent,
       sum(price)::DOUBLE / count(*) AS avg_purchase_value, min(d) AS first_purchase_date, max(d) AS last_purchase_date,
       CAST(max(d) - min(d) + 1 AS INTEGER) AS customer_lifespan_days, count(DISTINCT d) AS active_days,
       CAST(DATE '2023-03-01' - max(d) AS INTEGER) AS days_since_last_purchase
FROM p GROUP BY user_id
"""

CUSTOMER_FEATURES_SQL = _FEATURES

CUSTOMER_ENGAGEMENT_SQL = f"""
SELECT customer_id,
       CASE WHEN customer_lifespan_days > 0 THEN active_days / customer_lifespan_days ELSE 1.0 END AS engagement_rate,
       CASE WHEN active_days > 0 THEN total_purchases / active_days ELSE total_purchases END::DOUBLE AS purchase_intensity
FROM ({_FEATURES})
"""

_THRESHOLDS = f"""
SELECT quantile_cont(total_spent::DOUBLE, 0.5) AS spend_p50, quantile_cont(total_spent::DOUBLE, 0.8) AS spend_p80,
       quantile_cont(total_purchases::DOUBLE, 0.3) AS freq_p30, quantile_cont(total_purchases::DOUBLE, 0.5) AS freq_p50,
       quantile_cont(total_purchases::DOUBLE, 0.8) AS freq_p80,
       quantile_cont(days_since_last_purchase::DOUBLE, 0.2) AS recency_p20,
       quantile_cont(days_since_last_purchase::DOUBLE, 0.8) AS recency_p80
FROM ({_FEATURES})
"""

SEGMENT_THRESHOLDS_SQL = _THRESHOLDS

SEGMENTED_BUYERS_SQL = f"""
SELECT f.*,
  CASE
    WHEN f.total_spent::DOUBLE >= t.spend_p80 AND f.total_purchases >= t.freq_p80 AND f.days_since_last_purchase <= t.recency_p20 THEN 'Platinum Customer'
    WHEN (f.total_spent::DOUBLE >= t.spend_p80 OR f.total_purchases >= t.freq_p80) AND f.days_since_last_purchase <= t.recency_p80 THEN 'Gold Customer'
    WHEN f.total_spent::DOUBLE >= t.spend_p50 AND f.total_purchases >= t.freq_p50 THEN 'Silver Customer'
    WHEN f.total_purchases <= t.freq_p30 AND f.days_since_last_purchase <= t.recency_p20 THEN 'New Customer'
    WHEN f.days_since_last_purchase >= t.recency_p80 THEN 'Inactive Customer'
    ELSE 'Regular Customer'
  END AS segment,
  CASE WHEN f.customer_lifespan_days > 0 THEN f.active_days / f.customer_lifespan_days ELSE 1.0 END AS engagement_rate,
  CASE WHEN f.active_days > 0 THEN f.total_purchases / f.active_days ELSE f.total_purchases END::DOUBLE AS purchase_intensity
FROM ({_FEATURES}) f, ({_THRESHOLDS}) t
"""

ASSIGN_SEGMENTS_SQL = f"SELECT customer_id, segment AS customer_segment FROM ({SEGMENTED_BUYERS_SQL})"

SEGMENT_DISTRIBUTION_SQL = f"""
SELECT segment, count(*) AS customers, 100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS pct
FROM ({SEGMENTED_BUYERS_SQL}) GROUP BY segment ORDER BY customers DESC
"""

SEGMENT_METRICS_SQL = f"""
SELECT segment, count(*) AS count, avg(total_spent::DOUBLE) AS avg_spent, avg(total_purchases::DOUBLE) AS avg_purchases,
       avg(days_since_last_purchase::DOUBLE) AS avg_recency
FROM ({SEGMENTED_BUYERS_SQL}) GROUP BY segment
"""

CUSTOMER_SEGMENTATION_REPORT_SQL = f"""
WITH r AS (
  SELECT segment, count(*) AS customers, CAST(sum(total_spent) AS DECIMAL(20,2)) AS revenue,
         avg(total_spent::DOUBLE) AS avg_spent, avg(total_purchases::DOUBLE) AS avg_purchases,
         avg(avg_purchase_value) AS avg_purchase_value, avg(days_since_last_purchase::DOUBLE) AS avg_recency,
         avg(engagement_rate) AS avg_engagement, avg(purchase_intensity) AS avg_intensity
  FROM ({SEGMENTED_BUYERS_SQL}) GROUP BY segment)
SELECT r.*, 100.0::DOUBLE * customers / sum(customers) OVER () AS customer_pct,
       100.0::DOUBLE * revenue::DOUBLE / sum(revenue::DOUBLE) OVER () AS revenue_pct,
       coalesce(c.campaign, (SELECT campaign FROM segment_campaigns WHERE segment_label = 'default')) AS campaign
FROM r LEFT JOIN segment_campaigns c ON c.segment_label = r.segment
"""

RECENCY_FREQUENCY_POINTS_SQL = f"""
SELECT customer_id, segment, days_since_last_purchase / 30.0::DOUBLE AS recency_months, total_purchases AS frequency
FROM ({SEGMENTED_BUYERS_SQL})
"""

TOP_CUSTOMERS_BY_SPEND_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, customer_id) AS INTEGER) AS rank, customer_id, total_spent, total_purchases
FROM ({_FEATURES}) ORDER BY total_spent DESC, customer_id LIMIT 10
"""

"""Buyer clustering jobs: elbow search, behaviour clusters and the principal-component view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import clustering, segments
from shoplens.operators.purchases import priced_purchases
from shoplens.plans.segmentation import SEGMENTED_BUYERS_SQL, buyer_features
from shoplens.sources.catalog import replace_table
from shoplens.tables import SHOP_EVENTS, read_table

CUSTOMER_TABLE = "customers"
BEHAVIOUR = ["total_purchases", "total_spent", "avg_purchase_value", "days_since_last_purchase", "engagement_rate", "purchase_intensity"]
RFM = ["total_purchases", "total_spent", "days_since_last_purchase"]
BEHAVIOUR_CLUSTERS, RFM_CLUSTERS = 6, 5


def _priced(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_table(spark, data_dir, SHOP_EVENTS).select("event_type", "price", "user_id")
    return priced_purchases(events)


def spend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend, purchase rows and mean purchase value per buyer with a priced purchase."""
    return clustering.spend_features(_priced(spark, data_dir))


def _elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    points = clustering.prepared_points(clustering.spend_features(_priced(spark, data_dir)), "user_id", ["total_spent", "order_count"])
    return clustering.elbow_curve(spark, points)


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inertia for one to ten clusters of buyers by spend and purchase count."""
    return _elbow(spark, data_dir)


def elbow_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster count at the sharpest bend of the elbow curve."""
    return clustering.elbow_point(_elbow(spark, data_dir))


def _behaviour_clusters(buyers: DataFrame) -> DataFrame:
    points = clustering.prepared_points(buyers, "customer_id", BEHAVIOUR)
    centroids, _ = clustering.kmeans(points, BEHAVIOUR_CLUSTERS)
    return clustering.assign(points, centroids).select("customer_id", "cluster")


def customer_clusters(spark: SparkSession, data_dir: str, buyers: DataFrame | None = None) -> DataFrame:
    """Six behaviour clusters of buyers; ``buyers`` may be the stored buyer table."""
    return _behaviour_clusters(buyer_features(spark, data_dir) if buyers is None else buyers)


def build_customer_table(spark: SparkSession, data_dir: str, name: str = CUSTOMER_TABLE, root: str | None = None) -> DataFrame:
    """Build and replace the table of all buyers with their features, behaviour cluster and segment.

    The events are read once. Segment reports and clustering take the returned table as ``buyers``,
    so they need not read the events again.
    """
    features = buyer_features(spark, data_dir)
    clusters = _behaviour_clusters(features) if not features.isEmpty() else features.select("customer_id", F.lit(0).alias("cluster"))
    buyers = segments.assign_segments(features.join(clusters, "customer_id"))
    return replace_table(buyers, name, root, sort_by=["customer_id"])


def _rfm_points(spark: SparkSession, data_dir: str) -> DataFrame:
    points = clustering.prepared_points(buyer_features(spark, data_dir), "customer_id", RFM)
    return clustering.project(points, clustering.pca_components(points))


def rfm_pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers' scaled purchases, spend and recency on the two main components."""
    return _rfm_points(spark, data_dir).select("customer_id", "pc1", "pc2")


def _rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    points = _rfm_points(spark, data_dir)
    centroids, _ = clustering.kmeans(points.drop("pc1", "pc2"), RFM_CLUSTERS)
    return clustering.assign(points, centroids).select("customer_id", "cluster", "pc1", "pc2")


def rfm_clusters_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five recency-frequency-spend clusters with their position in the component plane."""
    return _rfm_clusters(spark, data_dir)


def projected_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centres of the five clusters in the component plane."""
    return _rfm_clusters(spark, data_dir).groupBy("cluster").agg(F.avg("pc1").alias("pc1"), F.avg("pc2").alias("pc2")).orderBy("cluster")


def segmentation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers, revenue, behaviour clusters in use and segments in use."""
    features = buyer_features(spark, data_dir)
    segmented = segments.assign_segments(features)
    clusters = _behaviour_clusters(features).agg(F.count_distinct("cluster").alias("n")).first()["n"]
    totals = segmented.agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("total_spent"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        F.count_distinct("customer_segment").alias("segments"),
    )
    return totals.select("customers", "revenue", F.lit(clusters).cast("bigint").alias("clusters"), "segments")


SPEND_FEATURES_SQL = """
SELECT user_id, CAST(sum(price) AS DECIMAL(20,2)) AS total_spent, count(*) AS order_count,
       sum(price)::DOUBLE / count(*) AS avg_order_value
FROM shop_events WHERE event_type = 'purchase' AND price IS NOT NULL GROUP BY user_id
"""

SEGMENTATION_SUMMARY_SQL = f"""
SELECT count(*) AS customers, CAST(coalesce(sum(total_spent), 0) AS DECIMAL(20,2)) AS revenue,
       least(6, (SELECT count(*) FROM (SELECT DISTINCT total_purchases, total_spent, avg_purchase_value,
                                        days_since_last_purchase, engagement_rate, purchase_intensity
                                        FROM ({SEGMENTED_BUYERS_SQL})))) AS clusters,
       count(DISTINCT segment) AS segments
FROM ({SEGMENTED_BUYERS_SQL})
"""

"""Reports on visits, carts, baskets and loyalty, and the reference SQL that states their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import DEFAULT_AS_OF
from shoplens.functions.materialize import materialize
from shoplens.functions.time import utc_date
from shoplens.operators import journeys
from shoplens.operators.purchases import positive_purchases
from shoplens.session import scratch_path
from shoplens.tables import SHOP_EVENTS, read_table


def session_funnel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Share of visits that reach a view, a cart and a purchase.

    The flags of every visit are written as a table to ``out_dir`` (a new folder under the checkpoint
    location by default) and counted from there.
    """
    out_dir = out_dir or scratch_path(spark, "session_flags")
    journeys.session_flags(read_table(spark, data_dir, SHOP_EVENTS).select("user_session", "event_type")).write.parquet(out_dir)
    return journeys.session_funnel(spark.read.parquet(out_dir))


def rfm_value_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers and revenue per recency and frequency tertile."""
    positive = positive_purchases(read_table(spark, data_dir, SHOP_EVENTS).select("event_type", "event_time", "user_id", "price"))
    recency = F.datediff(F.lit(DEFAULT_AS_OF), F.max(utc_date("event_time")))
    buyers = positive.groupBy("user_id").agg(recency.alias("recency"), F.count(F.lit(1)).alias("frequency"), F.sum("price").alias("spend"))
    return journeys.value_matrix(materialize(buyers), "recency", "frequency", "spend")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many buyers of each first-purchase month buy again in later months, and what they spend."""
    return journeys.cohort_retention(positive_purchases(read_table(spark, data_dir, SHOP_EVENTS).select("event_type", "event_time", "user_id", "price")))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products left in carts, for reminder mails."""
    return journeys.abandoned_carts(read_table(spark, data_dir, SHOP_EVENTS).select("event_type", "event_time", "user_id", "product_id", "price"))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought in the same visit, for cross-selling."""
    return journeys.bought_together(read_table(spark, data_dir, SHOP_EVENTS).select("event_type", "user_session", "product_id"))


SESSION_FUNNEL_SQL = """
WITH flags AS (
    SELECT user_session, bool_or(coalesce(event_type = 'view', false)) AS viewed, bool_or(coalesce(event_type = 'cart', false)) AS carted,
           bool_or(coalesce(event_type = 'purchase', false)) AS purchased
    FROM shop_events WHERE user_session IS NOT NULL GROUP BY 1
), steps AS (
    SELECT 'view' AS step, count(*) FILTER (WHERE viewed) AS sessions, count(*) AS n FROM flags
    UNION ALL SELECT 'cart', count(*) FILTER (WHERE carted), count(*) FROM flags
    UNION ALL SELECT 'purchase', count(*) FILTER (WHERE purchased), count(*) FROM flags
)
SELECT step, sessions, 100.0::DOUBLE * sessions / nullif(n, 0) AS pct FROM steps
"""

RFM_VALUE_MATRIX_SQL = """
WITH buyers AS (
    SELECT user_id, count(*) AS f, sum(price) AS s, date_diff('day', max(event_time)::DATE, DATE '2023-03-01') AS r
    FROM shop_events WHERE event_type = 'purchase' AND price > 0 GROUP BY 1
), limits AS (
    SELECT quantile_disc(r, 1.0 / 3) AS r1, quantile_disc(r, 2.0 / 3) AS r2, quantile_disc(f, 1.0 / 3) AS f1, quantile_disc(f, 2.0 / 3) AS f2 FROM buyers
), placed AS (
    SELECT CASE WHEN r <= r1 THEN 1 WHEN r <= r2 THEN 2 ELSE 3 END AS rt, CASE WHEN f <= f1 THEN 1 WHEN f <= f2 THEN 2 ELSE 3 END AS ft, s
    FROM buyers, limits
)
SELECT a.i::INT AS recency_tertile, b.i::INT AS frequency_tertile, count(s) AS buyers, coalesce(sum(s), 0)::DECIMAL(20,2) AS revenue
FROM range(1, 4) a(i) CROSS JOIN range(1, 4) b(i) LEFT JOIN placed ON rt = a.i AND ft = b.i GROUP BY 1, 2
"""

COHORT_RETENTION_SQL = """
WITH paid AS (SELECT user_id, date_trunc('month', event_time)::DATE AS m, price FROM shop_events WHERE event_type = 'purchase' AND price > 0),
cohorts AS (SELECT user_id, min(m) AS c FROM paid GROUP BY 1),
sizes AS (SELECT c, count(*) AS n FROM cohorts GROUP BY 1)
SELECT c AS cohort_month, date_diff('month', c, m)::INT AS months_since, count(DISTINCT user_id) AS buyers, sum(price)::DECIMAL(20,2) AS revenue,
       100.0::DOUBLE * count(DISTINCT user_id) / any_value(n) AS retention_pct
FROM paid JOIN cohorts USING (user_id) JOIN sizes USING (c) GROUP BY 1, 2
"""

ABANDONED_CARTS_SQL = """
WITH settled AS (SELECT user_id, product_id, max(event_time) AS t FROM shop_events WHERE event_type IN ('remove_from_cart', 'purchase') GROUP BY 1, 2),
carted AS (SELECT user_id, product_id, event_time, max(price) AS price FROM shop_events WHERE event_type = 'cart' GROUP BY 1, 2, 3),
latest AS (SELECT * FROM carted QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY event_time DESC) = 1)
SELECT l.user_id, l.product_id, l.event_time AS carted_at, l.price
FROM latest l LEFT JOIN settled s ON l.user_id = s.user_id AND l.product_id = s.product_id WHERE s.t IS NULL OR l.event_time > s.t
"""

BOUGHT_TOGETHER_SQL = """
WITH lines AS (SELECT DISTINCT user_session, product_id FROM shop_events WHERE event_type = 'purchase' AND user_session IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM lines GROUP BY 1)
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS baskets, count(*)::DOUBLE / any_value(na.n) AS confidence,
       count(*)::DOUBLE / any_value(na.n) / (any_value(nb.n)::DOUBLE / (SELECT count(DISTINCT user_session) FROM lines)) AS lift
FROM lines a JOIN lines b ON a.user_session = b.user_session AND a.product_id != b.product_id
JOIN n na ON na.product_id = a.product_id JOIN n nb ON nb.product_id = b.product_id GROUP BY 1, 2
"""

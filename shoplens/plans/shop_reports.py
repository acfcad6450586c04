"""Shop reports over the event table: event mix, conversion, sales series and prices.

Every job takes ``(spark, data_dir)`` and reads ``shop_events`` from that folder. The SQL
constants beside the jobs state the same results for DuckDB over the same tables; the test
suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import distributions, purchases, reports
from shoplens.sources.catalog import replace_table
from shoplens.tables import SHOP_EVENTS, read_table

DAILY_SUMMARY_TABLE = "daily_sales_summary"

EVENT_COLUMNS_READ = ["event_time", "event_type", "product_id", "price", "user_id"]


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SHOP_EVENTS).select(*EVENT_COLUMNS_READ)


def event_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per raw event type with their share, largest first."""
    return reports.event_distribution(read_table(spark, data_dir, SHOP_EVENTS).select("event_type"))


def conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """View-to-cart, cart-to-purchase and view-to-purchase event-count ratios."""
    return reports.conversion_rates(read_table(spark, data_dir, SHOP_EVENTS).select("event_type"))


def purchase_calendar_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period purchases with day and month keys."""
    return purchases.purchase_calendar_rows(_events(spark, data_dir))


def purchase_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, revenue and buyers of the reporting period."""
    return reports.purchase_totals(purchases.period_purchases(_events(spark, data_dir)))


def daily_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct buyers per day of the reporting period."""
    return reports.daily_customers(purchases.purchase_calendar_rows(_events(spark, data_dir)))


def approx_daily_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct buyers per day, within a few percent of the exact count."""
    return reports.approx_daily_customers(purchases.purchase_calendar_rows(_events(spark, data_dir)))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month of the reporting period."""
    return reports.monthly_sales(purchases.purchase_calendar_rows(_events(spark, data_dir)))


def daily_spend_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue over daily distinct buyers."""
    return reports.daily_spend_per_customer(purchases.purchase_calendar_rows(_events(spark, data_dir)))


def period_sales_summary(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store one sales summary per day in the table ``daily_sales_summary`` and answer all periods from it."""
    bought = purchases.with_calendar(purchases.period_purchases(_events(spark, data_dir)))
    daily = replace_table(reports.daily_summaries(bought), DAILY_SUMMARY_TABLE, root, sort_by=["date"])
    return reports.period_sales_summary(daily)


def describe_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of priced purchase prices."""
    return distributions.describe_prices(purchases.priced_purchases(_events(spark, data_dir)))


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of priced purchase prices."""
    return distributions.box_stats(purchases.priced_purchases(_events(spark, data_dir)), "price")


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced purchase rows outside the box-plot fences."""
    return distributions.price_outliers(purchases.priced_purchases(_events(spark, data_dir)))


def price_main_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price range holding the bulk of purchases."""
    return distributions.main_range(purchases.priced_purchases(_events(spark, data_dir)), "price")


def average_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean purchased item price per buyer."""
    return distributions.average_basket(purchases.priced_purchases(_events(spark, data_dir)))


def basket_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers over buyers' mean purchase prices."""
    baskets = distributions.average_basket(purchases.priced_purchases(_events(spark, data_dir)))
    return distributions.box_stats(baskets, "avg_basket_price")


def frequency_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers by purchase count range."""
    return distributions.frequency_buckets(purchases.positive_purchases(_events(spark, data_dir)))


def spending_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers by total spend range."""
    return distributions.spending_buckets(purchases.positive_purchases(_events(spark, data_dir)))


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based price quartiles for very large tables."""
    return distributions.approx_price_quartiles(purchases.priced_purchases(_events(spark, data_dir)))


_PERIOD = (
    "event_type = 'purchase' AND event_time >= TIMESTAMPTZ '2022-10-01 00:00:00+00' "
    "AND event_time < TIMESTAMPTZ '2023-02-28 00:00:00+00'"
)
_DAY = "CAST(event_time AT TIME ZONE 'UTC' AS DATE)"

EVENT_DISTRIBUTION_SQL = """
SELECT coalesce(event_type, 'unknown') AS action, count(*) AS count,
       100.0::DOUBLE * count(*) / (SELECT count(*) FROM shop_events) AS pct
FROM shop_events GROUP BY event_type ORDER BY count DESC
"""

CONVERSION_RATES_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE event_type = 'view')::DOUBLE AS v,
         count(*) FILTER (WHERE event_type = 'cart')::DOUBLE AS c,
         count(*) FILTER (WHERE event_type = 'purchase')::DOUBLE AS p
  FROM shop_events)
SELECT 'view' AS from_step, 'cart' AS to_step, CASE WHEN v = 0 THEN NULL ELSE 100 * c / v END AS pct FROM c
UNION ALL SELECT 'cart', 'purchase', CASE WHEN c = 0 THEN NULL ELSE 100 * p / c END FROM c
UNION ALL SELECT 'view', 'purchase', CASE WHEN v = 0 THEN NULL ELSE 100 * p / v END FROM c
"""

PURCHASE_CALENDAR_ROWS_SQL = f"""
SELECT event_time, user_id, price, {_DAY} AS date, CAST(date_trunc('month', {_DAY}) AS DATE) AS month
FROM shop_events WHERE {_PERIOD}
"""

PURCHASE_TOTALS_SQL = f"""
SELECT count(*) AS purchases, CAST(coalesce(sum(price), 0) AS DECIMAL(20,2)) AS total_sales,
       count(DISTINCT user_id) AS customers
FROM shop_events WHERE {_PERIOD}
"""

DAILY_CUSTOMERS_SQL = f"""
SELECT {_DAY} AS date, count(DISTINCT user_id) AS customers
FROM shop_events WHERE {_PERIOD} GROUP BY 1 ORDER BY 1
"""

MONTHLY_SALES_SQL = f"""
SELECT CAST(date_trunc('month', {_DAY}) AS DATE) AS month,
       strftime(CAST(date_trunc('month', {_DAY}) AS DATE), '%b') AS label,
       CAST(coalesce(sum(price), 0) AS DECIMAL(20,2)) AS sales,
       CAST(coalesce(sum(price), 0) AS DOUBLE) / 1000000.0 AS sales_millions
FROM shop_events WHERE {_PERIOD} GROUP BY 1, 2 ORDER BY 1
"""

DAILY_SPEND_PER_CUSTOMER_SQL = f"""
SELECT {_DAY} AS date, CAST(coalesce(sum(price), 0) AS DECIMAL(20,2)) AS sales,
       count(DISTINCT user_id) AS customers,
       CAST(coalesce(sum(price), 0) AS DOUBLE) / count(DISTINCT user_id) AS avg_spend
FROM shop_events WHERE {_PERIOD} GROUP BY 1 ORDER BY 1
"""

_PRICED = "SELECT * FROM shop_events WHERE event_type = 'purchase' AND price IS NOT NULL"

DESCRIBE_PRICES_SQL = f"""
SELECT count(*) AS count, avg(price::DOUBLE) AS mean, stddev_samp(price::DOUBLE) AS std,
       min(price::DOUBLE) AS min, quantile_cont(price::DOUBLE, 0.25) AS q1,
       quantile_cont(price::DOUBLE, 0.5) AS median, quantile_cont(price::DOUBLE, 0.75) AS q3,
       max(price::DOUBLE) AS max
FROM ({_PRICED})
"""


def _box_sql(source: str, column: str) -> str:
    return f"""
WITH v AS (SELECT {column}::DOUBLE AS x FROM ({source})),
q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM v),
f AS (SELECT q1, median, q3, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.q1, f.median, f.q3,
       least(f.q1, (SELECT min(x) FROM v WHERE x >= f.lo)) AS whisker_low,
       greatest(f.q3, (SELECT max(x) FROM v WHERE x <= f.hi)) AS whisker_high,
       (SELECT count(*) FROM v WHERE x < f.lo OR x > f.hi) AS outliers
FROM f
"""


PRICE_BOX_STATS_SQL = _box_sql(_PRICED, "price")

PRICE_OUTLIERS_SQL = f"""
WITH q AS (SELECT quantile_cont(price::DOUBLE, 0.25) AS q1, quantile_cont(price::DOUBLE, 0.75) AS q3 FROM ({_PRICED}))
SELECT p.event_time, p.user_id, p.product_id, p.price
FROM ({_PRICED}) p, q
WHERE p.price::DOUBLE < q.q1 - 1.5 * (q.q3 - q.q1) OR p.price::DOUBLE > q.q3 + 1.5 * (q.q3 - q.q1)
"""

PRICE_MAIN_RANGE_SQL = f"""
WITH q AS (SELECT quantile_cont(price::DOUBLE, 0.25) AS q1, quantile_cont(price::DOUBLE, 0.75) AS q3,
                  quantile_cont(price::DOUBLE, 0.95) AS p95, min(price::DOUBLE) AS mn FROM ({_PRICED}))
SELECT greatest(q1 - 1.5 * (q3 - q1), mn) AS lower, least(q3 + 1.5 * (q3 - q1), p95) AS upper FROM q
"""

AVERAGE_BASKET_SQL = f"""
SELECT user_id, sum(price)::DOUBLE / count(*) AS avg_basket_price FROM ({_PRICED}) GROUP BY user_id
"""

BASKET_BOX_STATS_SQL = _box_sql(AVERAGE_BASKET_SQL, "avg_basket_price")

_POSITIVE = "SELECT * FROM shop_events WHERE event_type = 'purchase' AND price > 0"


def _bucket_sql(measure: str, edges: tuple[int, ...]) -> str:
    labels = [f"{edges[i]}-{edges[i + 1]}" for i in range(len(edges) - 1)] + [f"{edges[-1]}+"]
    cases = " ".join(
        f"WHEN m >= {edges[i]} AND m < {edges[i + 1]} THEN {i}" for i in range(len(edges) - 1)
    ) + f" WHEN m >= {edges[-1]} THEN {len(edges) - 1}"
    values = ", ".join(f"({i}, '{label}')" for i, label in enumerate(labels))
    return f"""
WITH per_buyer AS (SELECT user_id, {measure} AS m FROM ({_POSITIVE}) GROUP BY user_id),
b AS (SELECT CASE {cases} END AS bucket_index, count(*) AS customers FROM per_buyer GROUP BY 1),
labels(bucket_index, bucket) AS (VALUES {values})
SELECT labels.bucket_index::INTEGER AS bucket_index, labels.bucket, coalesce(b.customers, 0) AS customers
FROM labels LEFT JOIN b USING (bucket_index) ORDER BY 1
"""


FREQUENCY_BUCKETS_SQL = _bucket_sql("count(*)", distributions.FREQUENCY_EDGES)
SPENDING_BUCKETS_SQL = _bucket_sql("sum(price)", distributions.SPENDING_EDGES)

"""Shop reports against DuckDB statements of the same results, on regular and odd data."""

from __future__ import annotations

import pytest

from shoplens.operators import distributions
from shoplens.plans import shop_reports as jobs
from tests.conftest import duck_connection

CASES = [
    (jobs.event_distribution, jobs.EVENT_DISTRIBUTION_SQL),
    (jobs.conversion_rates, jobs.CONVERSION_RATES_SQL),
    (jobs.purchase_calendar_rows, jobs.PURCHASE_CALENDAR_ROWS_SQL),
    (jobs.purchase_totals, jobs.PURCHASE_TOTALS_SQL),
    (jobs.daily_customers, jobs.DAILY_CUSTOMERS_SQL),
    (jobs.monthly_sales, jobs.MONTHLY_SALES_SQL),
    (jobs.daily_spend_per_customer, jobs.DAILY_SPEND_PER_CUSTOMER_SQL),
    (jobs.describe_prices, jobs.DESCRIBE_PRICES_SQL),
    (jobs.price_box_stats, jobs.PRICE_BOX_STATS_SQL),
    (jobs.price_outliers, jobs.PRICE_OUTLIERS_SQL),
    (jobs.price_main_range, jobs.PRICE_MAIN_RANGE_SQL),
    (jobs.average_basket, jobs.AVERAGE_BASKET_SQL),
    (jobs.basket_box_stats, jobs.BASKET_BOX_STATS_SQL),
    (jobs.frequency_buckets, jobs.FREQUENCY_BUCKETS_SQL),
    (jobs.spending_buckets, jobs.SPENDING_BUCKETS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, compare_with_sql, job, sql, folder):
    data_dir = request.getfixturevalue(folder)
    compare_with_sql(job(spark, data_dir), sql, data_dir)


def test_event_distribution_is_ordered(spark, sf_dir):
    counts = [r["count"] for r in jobs.event_distribution(spark, sf_dir).collect()]
    assert counts == sorted(counts, reverse=True)


def test_days_do_not_follow_the_session_time_zone(spark, sf_dir):
    utc = sorted(map(tuple, jobs.daily_customers(spark, sf_dir).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        shifted = sorted(map(tuple, jobs.daily_customers(spark, sf_dir).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc


def test_price_on_a_fence_is_inside(spark):
    prices = spark.createDataFrame([(p,) for p in (3.61, 3.61, 8.45, 8.45, 15.71)], "price double").selectExpr("cast(price as decimal(10,2)) price")
    assert distributions.box_stats(prices, "price").first()["outliers"] == 0
    thirds = spark.createDataFrame([(1.00,), (1.00,), (1.01,)], "price double").selectExpr("cast(price as decimal(10,2)) price")
    assert abs(distributions.describe_prices(thirds).first()["mean"] - 3.01 / 3) < 1e-12


PERIODS_SQL = """
WITH p AS (SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS d, user_id, price::DOUBLE AS price, price AS exact FROM shop_events
           WHERE event_type = 'purchase' AND event_time >= TIMESTAMPTZ '2022-10-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2023-02-28 00:00:00+00'),
k AS (SELECT 'day' AS period, d AS start, * FROM p UNION ALL SELECT 'week', date_trunc('week', d)::DATE, * FROM p
      UNION ALL SELECT 'month', date_trunc('month', d)::DATE, * FROM p UNION ALL SELECT 'total', DATE '2022-10-01', * FROM p)
SELECT period, start, count(*), coalesce(sum(exact), 0)::DECIMAL(20,2), count(DISTINCT user_id), list(price ORDER BY price) FILTER (price IS NOT NULL) FROM k GROUP BY ALL
"""


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_stored_days_answer_all_periods(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    result = jobs.period_sales_summary(spark, data_dir, str(tmp_path))
    assert all(str(tmp_path) in path for path in result.inputFiles())
    expected = {(r[0], r[1]): r[2:] for r in duck_connection(data_dir).execute(PERIODS_SQL).fetchall()}
    rows = result.collect()
    assert {(r["period"], r["start"]) for r in rows} == set(expected) and len(rows) == len(expected)
    for r in rows:
        purchases, sales, customers, prices = expected[r["period"], r["start"]]
        assert (r["purchases"], r["sales"]) == (purchases, sales)
        assert abs(r["customers"] - customers) <= 0.05 * customers
        for q, value in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            n = len(prices or [])
            assert (value is None) == (n == 0)
            if n:
                assert value in prices
                assert sum(p <= value for p in prices) >= (q - 0.01) * n and sum(p < value for p in prices) <= (q + 0.01) * n


def test_approx_reports_are_close_to_exact_ones(spark, sf_dir):
    exact = {r[0]: r[1] for r in jobs.daily_customers(spark, sf_dir).collect()}
    estimated = {r[0]: r[1] for r in jobs.approx_daily_customers(spark, sf_dir).collect()}
    assert estimated.keys() == exact.keys()
    assert all(abs(estimated[day] - n) <= max(1, 0.05 * n) for day, n in exact.items())

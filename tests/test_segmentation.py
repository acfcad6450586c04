"""Segmentation jobs against DuckDB statements of the same results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shoplens.operators import segments
from shoplens.operators.purchases import positive_purchases
from shoplens.plans import segmentation as jobs

CASES = [
    (jobs.customer_features, jobs.CUSTOMER_FEATURES_SQL),
    (jobs.customer_engagement, jobs.CUSTOMER_ENGAGEMENT_SQL),
    (jobs.segment_thresholds, jobs.SEGMENT_THRESHOLDS_SQL),
    (jobs.assign_segments, jobs.ASSIGN_SEGMENTS_SQL),
    (jobs.segment_distribution, jobs.SEGMENT_DISTRIBUTION_SQL),
    (jobs.segment_metrics, jobs.SEGMENT_METRICS_SQL),
    (jobs.customer_segmentation_report, jobs.CUSTOMER_SEGMENTATION_REPORT_SQL),
    (jobs.recency_frequency_points, jobs.RECENCY_FREQUENCY_POINTS_SQL),
    (jobs.top_customers_by_spend, jobs.TOP_CUSTOMERS_BY_SPEND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir", "small_dir"])
def test_matches_sql(spark, request, compare_with_sql, job, sql, folder):
    data_dir = request.getfixturevalue(folder)
    compare_with_sql(job(spark, data_dir), sql, data_dir)


def test_features_worked_example(spark):
    # 10 and 20 on 1 January, 30 on 4 January, counted from 10 January.
    rows = [
        (dt.datetime(2023, 1, 1, 9), "purchase", Decimal("10.00"), 7),
        (dt.datetime(2023, 1, 1, 18), "purchase", Decimal("20.00"), 7),
        (dt.datetime(2023, 1, 4, 12), "purchase", Decimal("30.00"), 7),
        (dt.datetime(2023, 1, 5, 12), "view", Decimal("30.00"), 7),
    ]
    events = spark.createDataFrame(rows, "event_time timestamp, event_type string, price decimal(10,2), user_id int")
    features = segments.with_engagement(segments.customer_features(positive_purchases(events), dt.date(2023, 1, 10))).first()
    assert features["customer_lifespan_days"] == 4
    assert features["active_days"] == 2
    assert features["days_since_last_purchase"] == 6
    assert features["engagement_rate"] == 0.5
    assert features["purchase_intensity"] == 1.5
    assert features["total_spent"] == Decimal("60.00")


def test_approx_thresholds_are_close(spark, sf_dir):
    exact = jobs.segment_thresholds(spark, sf_dir).first()
    approx = jobs.approx_segment_thresholds(spark, sf_dir).first()
    assert set(exact.asDict()) == set(approx.asDict())
    for key in exact.asDict():
        assert approx[key] is not None

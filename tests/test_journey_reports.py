"""Visit, cart, basket and loyalty reports against their reference SQL."""

from __future__ import annotations

import pytest

from shoplens.plans import journey_reports

REPORTS = ["session_funnel", "rfm_value_matrix", "cohort_retention", "abandoned_carts", "bought_together"]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, request, compare_with_sql, name, folder):
    data_dir = request.getfixturevalue(folder)
    compare_with_sql(getattr(journey_reports, name)(spark, data_dir), getattr(journey_reports, f"{name.upper()}_SQL"), data_dir)

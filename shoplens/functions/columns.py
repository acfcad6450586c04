"""Column names and fixed values of the shop event model."""

from __future__ import annotations

import datetime as dt

# The six columns of a monthly event table, in file order.
EVENT_COLUMNS = ["event_time", "event_type", "product_id", "price", "user_id", "user_session"]

# Item columns attached to events by enrichment, in table order.
ITEM_COLUMNS = ["category_id", "category_code", "brand"]

# Columns that must match for two events to be repeats of one action (all but the time).
NEAR_DUPLICATE_KEY = ["user_id", "product_id", "event_type", "price", "user_session"]

# Event types of the shop funnel.
VIEW, CART, REMOVE_FROM_CART, PURCHASE = "view", "cart", "remove_from_cart", "purchase"

# Reporting period of the sales charts: from 1 October 2022 up to, not including, 28 February 2023.
PERIOD_START = dt.datetime(2022, 10, 1, tzinfo=dt.timezone.utc)
PERIOD_END = dt.datetime(2023, 2, 28, tzinfo=dt.timezone.utc)

# Day from which recency is counted in the segmentation reports.
DEFAULT_AS_OF = dt.date(2023, 3, 1)

# Pattern selecting the monthly event tables of the warehouse (SQL LIKE).
MONTH_TABLE_PATTERN = "data_202%"

# The two classes of the labelled feature table and their numeric encoding.
CLASS_CODES = {"Jedi": 0, "Sith": 1}

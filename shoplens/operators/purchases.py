"""Purchase selections and calendar keys.

Three purchase selections exist on purpose and are not interchangeable:

* ``period_purchases``   - purchases inside the reporting period, any price (sales charts);
* ``priced_purchases``   - purchases with a price, zero and negative included (price charts);
* ``positive_purchases`` - purchases with a price above zero (buyer segmentation).

Event types compare exactly, so ``Purchase`` is not a purchase.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import PERIOD_END, PERIOD_START, PURCHASE
from shoplens.functions.time import utc_date


def with_calendar(events: DataFrame, time_column: str = "event_time") -> DataFrame:
    """Add ``date`` (UTC day) and ``month`` (first day of that month) keys."""
    return events.withColumn("date", utc_date(time_column)).withColumn("month", F.trunc(F.col("date"), "month"))


def period_purchases(events: DataFrame, start: dt.datetime = PERIOD_START, end: dt.datetime = PERIOD_END) -> DataFrame:
    """Purchases with ``start <= event_time < end``, whatever their price."""
    return events.where(
        (F.col("event_type") == PURCHASE) & (F.col("event_time") >= F.lit(start)) & (F.col("event_time") < F.lit(end))
    )


def priced_purchases(events: DataFrame) -> DataFrame:
    """Purchases with a non-null price; zero and negative prices stay."""
    return events.where((F.col("event_type") == PURCHASE) & F.col("price").isNotNull())


def positive_purchases(events: DataFrame) -> DataFrame:
    """Purchases with a price above zero."""
    return events.where((F.col("event_type") == PURCHASE) & (F.col("price") > 0))


def purchase_calendar_rows(events: DataFrame) -> DataFrame:
    """Period purchases with their day and month keys, the input of the sales series."""
    return with_calendar(period_purchases(events)).select("event_time", "user_id", "price", "date", "month")

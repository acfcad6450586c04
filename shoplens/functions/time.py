"""Calendar keys that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(column: str | Column) -> Column:
    """The UTC calendar day of a timestamp, whatever ``spark.sql.session.timeZone`` is."""
    col = F.col(column) if isinstance(column, str) else column
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(column: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(column), "month")

"""Ingest jobs for raw CSV files held in ``csv_lines``.

The load jobs write into ``target`` (a new folder under the checkpoint location when not
given, so a run reports first-run outcomes); rerunning with the same ``target`` skips
tables that already hold rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import scratch_path
from shoplens.sources import csv_lines
from shoplens.tables import CSV_LINES, read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CSV_LINES)


def load_event_files(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load each event file into its own table; report ``(table, status, rows)``."""
    return csv_lines.load_event_files(spark, _lines(spark, data_dir), target or scratch_path(spark, "monthly_tables"))


def event_file_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines breaking each load rule, per event file."""
    return csv_lines.event_file_violations(_lines(spark, data_dir))


def accepted_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the event files that pass every rule."""
    return csv_lines.accepted_event_rows(_lines(spark, data_dir))


def load_item_files(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the item files into the keyless item table; returns its rows."""
    _, table = csv_lines.load_item_files(spark, _lines(spark, data_dir), target or scratch_path(spark, "item_table"))
    return table.select("source_table", "product_id", "category_id", "category_code", "brand")

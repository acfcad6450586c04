"""Access to the stored Parquet tables the jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHOP_EVENTS = "shop_events"
ITEM_CATALOG = "item_catalog"
CSV_LINES = "csv_lines"
KNIGHT_TRAIN = "knight_train"
KNIGHT_TEST = "knight_test"
LABEL_LISTS = "label_lists"
SEGMENT_CAMPAIGNS = "segment_campaigns"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))

"""Writing tables: staged replacement, load-if-empty, clustered layout and CSV/text output.

Tables are registered in the session catalog with an explicit location under a table root,
so each written version has its own folder. Replacing a table writes the new version
first and only then moves the name over; the previous version stays readable as
``<name>__previous``. Nothing here deletes data files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from shoplens.session import default_table_root


def table_has_rows(spark: SparkSession, name: str) -> bool:
    """True when ``name`` exists in the catalog and holds at least one row."""
    if not spark.catalog.tableExists(name):
        return False
    return not spark.table(name).isEmpty()


def write_clustered(
    df: DataFrame, partition_by: Sequence[str] = (), sort_by: Sequence[str] = (), complete: Callable[[DataFrame], DataFrame] | None = None
):
    """A writer laid out for range lookups, with files of an even size.

    Spark sizes the writing tasks by the data (``spark.sql.adaptive.advisoryPartitionSizeInBytes``):
    small partition values share a task and large ones are split over several, so files neither
    shrink nor grow with the table. Rows are sorted within each task by ``sort_by``, which keeps
    the value ranges in Parquet's statistics narrow. ``complete`` adds columns that need no shuffle,
    after the rows have been sent to the tasks that write them.
    """
    order = list(partition_by) + [c for c in sort_by if c not in partition_by]
    out = df.hint("rebalance", *partition_by)
    if complete:
        out = complete(out)
    if order:
        out = out.sortWithinPartitions(*order)
    writer = out.write.format("parquet")
    return writer.partitionBy(*partition_by) if partition_by else writer


def table_location(spark: SparkSession, name: str) -> str:
    """The folder of the current version of table ``name``."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]


def replace_table(
    df: DataFrame,
    name: str,
    root: str | None = None,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    complete: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` and switch the name to it.

    The new version is complete before the old one is touched: write a staging table,
    rename the current table to ``<name>__previous``, rename staging to ``name``.
    A failure while writing leaves the current table as it was. ``complete`` is as in ``write_clustered``.
    """
    spark = df.sparkSession
    root = (root or default_table_root(spark)).rstrip("/")
    version = uuid.uuid4().hex[:12]
    staging = f"{name}__staging_{version}"
    location = f"{root}/{name}/v-{version}"
    write_clustered(df, partition_by, sort_by, complete).option("path", location).saveAsTable(staging)
    previous = f"{name}__previous"
    if spark.catalog.tableExists(name):
        spark.sql(f"DROP TABLE IF EXISTS {previous}")
        spark.sql(f"ALTER TABLE {name} RENAME TO {previous}")
    spark.sql(f"ALTER TABLE {staging} RENAME TO {name}")
    return spark.table(name)


def load_if_empty(df: DataFrame, name: str, root: str | None = None, partition_by: Sequence[str] = ()) -> tuple[str, int]:
    """Load ``df`` into table ``name`` unless that table already holds rows.

    Returns ``(status, rows)`` with status ``loaded`` or ``skipped``. A missing or empty
    table is (re)loaded, unlike ``mode("ignore")`` which also skips empty tables.
    """
    spark = df.sparkSession
    if table_has_rows(spark, name):
        return "skipped", spark.table(name).count()
    table = replace_table(df, name, root, partition_by=partition_by)
    return "loaded", table.count()


def query_table(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Run a parameterised query (``:name`` markers bound from ``args``) over catalog tables."""
    return spark.sql(sql, args=args or {})


def read_path_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet folder, or ``None`` when it does not exist yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write CSV part files with a header row and no index column."""
    df.write.mode(mode).option("header", True).csv(path)


def write_text_lines(df: DataFrame, column: str, order_by: Sequence[str], path: str, mode: str = "errorifexists") -> None:
    """Write one value per line in ``order_by`` order.

    A range partitioning on the order keys keeps the global order across part files
    (part ``i`` holds smaller keys than part ``i + 1``) without funnelling rows through one task.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        df.repartitionByRange(parts, *order_by)
        .sortWithinPartitions(*order_by)
        .select(df[column].cast("string"))
        .write.mode(mode)
        .text(path)
    )

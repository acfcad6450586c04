"""Intermediate tables in the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplens.session import scratch_path


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once and go on from the written table.

    Later steps then neither repeat the work nor depend on executors that may be lost. The
    table lies under the session's ``spark.checkpoint.dir``.
    """
    path = scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Cutting lineage at reused intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplens.session import checkpoint_root


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used where one intermediate result (such as the per-buyer features) feeds several
    statistics: the source is scanned once, and a lost executor does not force a rescan of
    the events because the copy lives in reliable storage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

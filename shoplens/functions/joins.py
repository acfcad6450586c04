"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension that is shipped whole to every task.
BROADCAST_MAX_ROWS = 1_000_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; counts no further than that."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting that it has at most ``max_rows`` rows.

    Beyond the bound the join stays a shuffle join, where adaptive execution splits
    skewed partitions (such as one hot product) into several tasks.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


def like_to_regex(pattern: str) -> str:
    """Translate a SQL LIKE pattern (``%`` any run, ``_`` one character) to an anchored regex."""
    out = []
    for ch in pattern:
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        else:
            out.append("\\" + ch if ch in ".^$*+?{}[]\\|()" else ch)
    return "^" + "".join(out) + "$"

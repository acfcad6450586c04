"""Shared fixtures: one Spark session, the data folders and a DuckDB comparison helper."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd
import pytest

from shoplens.session import build_session

PROJECT_TABLES = [
    "shop_events",
    "item_catalog",
    "csv_lines",
    "knight_train",
    "knight_test",
    "label_lists",
    "segment_campaigns",
]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app_name="shoplens-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return f"{data_root}/odd"


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return value.item()
    return value


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{v:.6e}"))
        else:
            key.append((1, str(v)))
    return key


def normalise_rows(rows) -> list[tuple]:
    return sorted((tuple(_normal(v) for v in row) for row in rows), key=_sort_key)


def assert_rows_equal(actual, expected, rel: float = 1e-6, abs_tol: float = 1e-9) -> None:
    a, e = normalise_rows(actual), normalise_rows(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"row {i}: widths differ"
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                assert va is not None and ve is not None, f"row {i}: {ra} != {re_}"
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=abs_tol), f"row {i}: {ra} != {re_}"
            else:
                assert va == ve, f"row {i}: {ra} != {re_}"


@pytest.fixture
def compare_with_sql():
    """Compare a Spark DataFrame with a DuckDB query over the same data folder."""

    def check(df, sql: str, data_dir: str, rel: float = 1e-6) -> None:
        expected = duck_connection(data_dir).execute(sql).fetchall()
        actual = [tuple(r) for r in df.collect()]
        assert_rows_equal(actual, expected, rel=rel)

    return check

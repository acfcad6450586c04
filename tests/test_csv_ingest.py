"""CSV ingest: a plain-Python reading of the same rules, made-up edge lines and reruns."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from shoplens.plans import csv_ingest as jobs

UUID = re.compile(r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$")
LINE_SCHEMA = "file_name string, line_no long, line string"


def split_csv(line: str):
    """Fields of one CSV line; None for an unquoted empty field, '' for a quoted one."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while i < n:
                if line[i] == '"' and i + 1 < n and line[i + 1] == '"':
                    buf.append('"')
                    i += 2
                elif line[i] == '"':
                    i += 1
                    break
                else:
                    buf.append(line[i])
                    i += 1
            while i < n and line[i] != ",":
                buf.append(line[i])
                i += 1
            fields.append("".join(buf))
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            fields.append(line[i:j] if j > i else None)
            i = j
        if i >= n:
            return fields
        i += 1


def expected_row(line: str):
    f = split_csv(line)
    if len(f) != 6:
        return None
    t, kind, product, price, user, session = f
    try:
        when = dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S UTC") if t and re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC", t) else None
    except ValueError:
        when = None
    if when is None or kind is None or len(kind) > 50:
        return None
    if product is None or not re.fullmatch(r"[+-]?\d+", product) or not -(2**63) <= int(product) < 2**63:
        return None
    if user is None or not re.fullmatch(r"[+-]?\d+", user) or not -(2**31) <= int(user) < 2**31:
        return None
    try:
        amount = Decimal(price).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) if price is not None else None
    except InvalidOperation:
        amount = None
    if amount is None or abs(amount) >= Decimal("100000000"):
        return None
    if session is not None and not UUID.match(session):
        return None
    return (when, kind, int(product), amount, int(user), session.lower() if session else None)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir", "small_dir"])
def test_accepted_rows_match_plain_python(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lines = spark.read.parquet(f"{data_dir}/csv_lines.parquet").where("file_name like 'data_%.csv'").collect()
    by_file: dict[str, list] = {}
    for r in lines:
        if r["line_no"] > 1:
            by_file.setdefault(r["file_name"], []).append(expected_row(r["line"]))
    expected = sorted(
        (*row, name[:-4]) for name, rows in by_file.items() if all(x is not None for x in rows) for row in rows
    )
    got = sorted(tuple(r) for r in jobs.accepted_event_rows(spark, data_dir).collect())
    assert got == expected


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


HEADER = "event_time,event_type,product_id,price,user_id,user_session"
SESSION = "ca7cc3d3-5fdc-4671-8f9f-572a7a4c84c4"


def test_load_and_rerun(spark, sf_dir, tmp_path):
    target = str(tmp_path / "monthly")
    first = {r["table"]: (r["status"], r["rows"]) for r in jobs.load_event_files(spark, sf_dir, target).collect()}
    assert first["data_2023_mar_0003"] == ("loaded", 0)
    assert first["data_2023_mar_0002"][0] == "rejected"
    loaded = spark.read.parquet(target)
    assert loaded.count() == sum(rows for status, rows in first.values() if status == "loaded")
    second = {r["table"]: r["status"] for r in jobs.load_event_files(spark, sf_dir, target).collect()}
    assert second["data_2023_mar_0000"] == "skipped" and second["data_2023_mar_0003"] == "loaded"
    assert spark.read.parquet(target).count() == loaded.count()

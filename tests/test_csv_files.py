"""Readers for files on disk: event and item CSV files, feature CSV and label text files."""

from __future__ import annotations

import os

import pytest

from shoplens.operators.profiling import preview
from shoplens.sources import csv_files
from shoplens.sources.catalog import load_if_empty


def _write_files(spark, sf_dir, folder, pattern):
    rows = spark.read.parquet(f"{sf_dir}/csv_lines.parquet").where(f"file_name like '{pattern}'").collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    os.makedirs(folder, exist_ok=True)
    for name, lines in by_file.items():
        with open(os.path.join(folder, name), "w") as out:
            out.write("\n".join(line for _, line in sorted(lines)) + "\n")
    return by_file


def test_rejected_load_names_the_rules(spark, sf_dir, tmp_path):
    folder = str(tmp_path / "events")
    _write_files(spark, sf_dir, folder, "data_%")
    with pytest.raises(ValueError, match="user_session"):
        csv_files.read_events_csv(spark, folder)
    good = str(tmp_path / "good")
    _write_files(spark, sf_dir, good, "data_2023_mar_0000%")
    assert csv_files.read_events_csv(spark, good).count() > 0


def test_items_keep_null_and_empty_apart(spark, tmp_path):
    path = tmp_path / "item_x.csv"
    # Made-up item rows: an unquoted empty brand, a quoted empty code.
    path.write_text('product_id,category_id,category_code,brand\n1,2,a.b,\n3,,"",z\n')
    rows = sorted(map(tuple, csv_files.read_items_csv(spark, str(path)).collect()), key=repr)
    assert rows == sorted([(1, 2, "a.b", None), (3, None, "", "z")], key=repr)


def test_feature_csv(spark, tmp_path):
    path = tmp_path / "features.csv"
    path.write_text("a,b,knight\n1.5,2,Jedi\n2.5,3,Sith\n")
    df = csv_files.read_feature_csv(spark, str(path))
    assert dict(df.dtypes) == {"a": "double", "b": "int", "knight": "string"}
    with pytest.raises(FileNotFoundError):
        csv_files.read_feature_csv(spark, str(tmp_path / "missing.csv"))


def test_label_file_line_numbers_across_splits(spark, tmp_path):
    path = tmp_path / "labels.txt"
    labels = ["Jedi" if i % 3 else "Sith" for i in range(5000)]
    path.write_text("\n".join(labels) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = csv_files.read_label_file(spark, str(path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r["line_no"], r["label"]) for r in rows) == [(i + 1, label) for i, label in enumerate(labels)]


def test_load_if_empty(spark, tmp_path):
    name = "load_if_empty_check"
    df = spark.range(3).withColumnRenamed("id", "x")
    assert load_if_empty(df, name, str(tmp_path)) == ("loaded", 3)
    assert load_if_empty(df, name, str(tmp_path)) == ("skipped", 3)
    spark.sql(f"DROP TABLE {name}")
    spark.range(0).withColumnRenamed("id", "x").write.option("path", str(tmp_path / "empty")).saveAsTable(name)
    assert load_if_empty(df, name, str(tmp_path)) == ("loaded", 3)


def test_preview(spark):
    df = spark.createDataFrame([(i, 10 - i) for i in range(10)], "a int, b int")
    assert [r["a"] for r in preview(df, ["b"], 3).collect()] == [9, 8, 7]


def test_query_table_and_ordering(spark):
    from shoplens.operators.profiling import sorted_rows
    from shoplens.sources.catalog import query_table

    spark.createDataFrame([(1, None), (2, 5), (3, 7)], "id int, v int").createOrReplaceTempView("ordering_check")
    try:
        assert query_table(spark, "SELECT id FROM ordering_check WHERE id >= :low", {"low": 2}).count() == 2
        asc = [r["id"] for r in sorted_rows(spark.table("ordering_check"), [("v", False)]).collect()]
        desc = [r["id"] for r in sorted_rows(spark.table("ordering_check"), [("v", True)]).collect()]
        assert asc == [2, 3, 1] and desc == [1, 3, 2]
    finally:
        spark.catalog.dropTempView("ordering_check")


@pytest.mark.parametrize("line", ["1,2,a.b", "one,2,a.b,c", "1,2," + "x" * 256 + ",c"])
def test_bad_item_files_are_rejected(spark, tmp_path, line):
    path = tmp_path / "item_bad.csv"
    path.write_text(f"product_id,category_id,category_code,brand\n1,2,a.b,c\n{line}\n")
    with pytest.raises(ValueError, match="1 lines"):
        csv_files.read_items_csv(spark, str(path))

"""Readers for CSV and text files on disk: monthly event files, item files, feature
tables and label lists.

Event and item files are read with Spark's CSV reader (one scan, split across tasks),
with every column as a string so the load rules of ``csv_lines`` apply unchanged: an
unquoted empty field is null, ``""`` is an empty string, and a line with the wrong number
of fields is caught as a malformed record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shoplens.sources.csv_lines import CSV_OPTIONS, EVENT_FIELDS, EVENT_RULES, ITEM_FIELDS, event_fields, item_fields, load_checked_files

CORRUPT = "_corrupt_record"


def _raw_csv(spark: SparkSession, path: str, fields: list[str]) -> DataFrame:
    schema = ", ".join(f"`{n}` string" for n in fields) + f", `{CORRUPT}` string"
    reader = spark.read.schema(schema).option("header", True).option("columnNameOfCorruptRecord", CORRUPT)
    for key, value in CSV_OPTIONS.items():
        reader = reader.option(key, value)
    return reader.csv(path).select("*", F.col("_metadata.file_name").alias("file_name"))


def read_event_files(spark: SparkSession, path: str) -> DataFrame:
    """Data lines of every event CSV file under ``path`` with typed columns and rule flags.

    Columns: ``file_name``, ``source_table`` (file stem), the six typed event columns and
    ``bad_<rule>`` per rule, as ``csv_lines.event_lines`` gives for lines held in a table.
    """
    raw = _raw_csv(spark, path, EVENT_FIELDS)
    fields = {name: F.col(name) for name in EVENT_FIELDS}
    return raw.select(
        "file_name",
        F.regexp_replace("file_name", r"\.csv$", "").alias("source_table"),
        *event_fields(fields, F.col(CORRUPT).isNull()),
    )


def check_constraints(events: DataFrame) -> DataFrame:
    """``(rule, violations)`` over all lines of ``read_event_files`` output; a load is
    accepted only when every count is 0. One aggregation touches every column."""
    counts = events.agg(*[F.count_if(F.col(f"bad_{r}")).alias(r) for r in EVENT_RULES])
    rows = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("violations")) for r in EVENT_RULES])
    return counts.select(F.inline(rows))


def read_events_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed six-column events of the CSV files under ``path``, all or nothing.

    Raises ``ValueError`` naming the broken rules when any line breaks one.
    """
    events = read_event_files(spark, path)
    broken = {r["rule"]: r["violations"] for r in check_constraints(events).collect() if r["violations"]}
    if broken:
        raise ValueError(f"rejected load of {path}: {broken}")
    return events.select(*EVENT_FIELDS)


def load_event_directory(spark: SparkSession, directory: str, target: str) -> DataFrame:
    """Load every ``data_*.csv`` file of ``directory`` into its own table under ``target``.

    Files are listed with the ``binaryFile`` source reading paths only (a header-only file
    still gets its outcome); their lines are read once by the CSV reader and checked per
    file exactly like held lines. Returns ``(table, status, rows)``.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "data_*.csv").load(directory)
        .select(F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"))
    )
    rows = read_event_files(spark, f"{directory.rstrip('/')}/data_*.csv")
    bad = None
    for rule in EVENT_RULES:
        bad = F.col(f"bad_{rule}") if bad is None else bad | F.col(f"bad_{rule}")
    counts = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("data_lines"), F.count_if(bad).alias("invalid_lines"))
    status = files.join(counts, "file_name", "left").select(
        "file_name",
        F.regexp_replace("file_name", r"\.csv$", "").alias("source_table"),
        F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
        F.when(F.coalesce("invalid_lines", F.lit(0)) == 0, F.lit("loaded")).otherwise(F.lit("rejected")).alias("status"),
    )
    return load_checked_files(spark, status, rows, target)


def read_items_csv(spark: SparkSession, path: str) -> DataFrame:
    """The four item columns, typed, keeping null and empty strings apart, all or nothing.

    Raises ``ValueError`` when a line has another number of fields, an unreadable id or a text
    that is too long.
    """
    raw = _raw_csv(spark, path, ITEM_FIELDS)
    items = raw.select(*item_fields({name: F.col(name) for name in ITEM_FIELDS}, F.col(CORRUPT).isNull()))
    broken = items.where("bad").count()
    if broken:
        raise ValueError(f"rejected load of {path}: {broken} lines cannot be loaded")
    return items.select(*ITEM_FIELDS)


def read_feature_csv(spark: SparkSession, path: str) -> DataFrame:
    """A feature table with a header and inferred types; a missing or malformed file fails."""
    try:
        return spark.read.option("header", True).option("inferSchema", True).option("mode", "FAILFAST").csv(path)
    except AnalysisException as exc:
        raise FileNotFoundError(path) from exc


def read_label_file(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, label)`` of a one-label-per-line text file, with exact 1-based line numbers.

    Lines keep file order inside each read split, and splits of one file are numbered in
    file order; the line number is the split's offset (from per-split counts, a table of
    one row per split) plus the position inside the split. No single task sees every line.
    """
    lines = spark.read.text(path).select(
        F.spark_partition_id().alias("_split"),
        (F.monotonically_increasing_id() % F.lit(1 << 33)).alias("_pos"),
        F.col("value").alias("label"),
    )
    counts = sorted((r["_split"], r["n"]) for r in lines.groupBy("_split").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, start = [], 0
    for split, n in counts:
        offsets.append((split, start))
        start += n
    table = spark.createDataFrame(offsets, "_split int, _offset long")
    return lines.join(F.broadcast(table), "_split").select(
        (F.col("_offset") + F.col("_pos") + 1).cast("int").alias("line_no"), "label"
    )

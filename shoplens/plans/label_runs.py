"""Evaluation jobs over stored label lists (truth and prediction files per run)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import evaluation
from shoplens.session import scratch_path
from shoplens.tables import LABEL_LISTS, read_table

LOG = logging.getLogger(__name__)


def _lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LABEL_LISTS)


def label_run_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truth and prediction line counts per run, with the length status."""
    return evaluation.run_lengths(_lists(spark, data_dir)).orderBy("run_id")


def read_label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truth and prediction per line of every run with lists of equal length."""
    return evaluation.label_pairs(_lists(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts per run."""
    return evaluation.confusion_matrix(evaluation.label_pairs(_lists(spark, data_dir)))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class metrics and accuracy per run.

    Runs of unequal length are not scored; all of them are written to an error table with their
    lengths, whose folder is logged.
    """
    lists = _lists(spark, data_dir)
    errors = scratch_path(spark, "label_run_errors")
    evaluation.run_lengths(lists).where(F.col("status") != "ok").write.parquet(errors)
    if not spark.read.parquet(errors).isEmpty():
        LOG.error("runs with unequal list lengths are not scored; they are listed in %s", errors)
    return evaluation.classification_report(evaluation.confusion_matrix(evaluation.label_pairs(lists)))


LABEL_RUN_CHECK_SQL = """
SELECT run_id, count(*) FILTER (WHERE list_kind = 'truth') AS truth_lines,
       count(*) FILTER (WHERE list_kind = 'prediction') AS prediction_lines,
       CASE WHEN count(*) FILTER (WHERE list_kind = 'truth') = count(*) FILTER (WHERE list_kind = 'prediction')
            THEN 'ok' ELSE 'length_mismatch' END AS status
FROM label_lists GROUP BY run_id
"""

READ_LABEL_PAIRS_SQL = f"""
WITH ok AS (SELECT run_id FROM ({LABEL_RUN_CHECK_SQL}) WHERE status = 'ok')
SELECT t.run_id, t.line_no, trim(t.label) AS truth, trim(p.label) AS prediction
FROM label_lists t JOIN label_lists p ON t.run_id = p.run_id AND t.line_no = p.line_no
WHERE t.list_kind = 'truth' AND p.list_kind = 'prediction' AND t.run_id IN (SELECT run_id FROM ok)
"""

CONFUSION_MATRIX_SQL = f"""
WITH pairs AS ({READ_LABEL_PAIRS_SQL}),
classes AS (SELECT DISTINCT run_id, truth AS label FROM pairs UNION SELECT DISTINCT run_id, prediction FROM pairs),
counts AS (SELECT run_id, truth, prediction, count(*) AS n FROM pairs GROUP BY ALL)
SELECT a.run_id, a.label AS truth, b.label AS prediction, coalesce(c.n, 0) AS count
FROM classes a JOIN classes b ON a.run_id = b.run_id
LEFT JOIN counts c ON c.run_id = a.run_id AND c.truth = a.label AND c.prediction = b.label
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH pairs AS ({READ_LABEL_PAIRS_SQL}),
classes AS (SELECT DISTINCT run_id, truth AS class FROM pairs UNION SELECT DISTINCT run_id, prediction FROM pairs),
s AS (SELECT c.run_id, c.class,
             count(*) FILTER (WHERE p.truth = c.class AND p.prediction = c.class)::DOUBLE AS hits,
             count(*) FILTER (WHERE p.prediction = c.class)::DOUBLE AS predicted,
             count(*) FILTER (WHERE p.truth = c.class) AS total
      FROM classes c JOIN pairs p ON p.run_id = c.run_id GROUP BY c.run_id, c.class),
m AS (SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE hits / predicted END AS precision,
                CASE WHEN total = 0 THEN 0.0 ELSE hits / total END AS recall FROM s),
a AS (SELECT run_id, avg(CASE WHEN truth = prediction THEN 1.0 ELSE 0.0 END) AS accuracy FROM pairs GROUP BY run_id)
SELECT m.run_id, m.class, m.precision, m.recall,
       CASE WHEN m.precision + m.recall = 0 THEN 0.0 ELSE 2 * m.precision * m.recall / (m.precision + m.recall) END AS f1,
       m.total, a.accuracy
FROM m JOIN a USING (run_id)
"""

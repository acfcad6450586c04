"""Label evaluation jobs against DuckDB and against the two worked confusion examples."""

from __future__ import annotations

import pytest
from shoplens.plans import label_runs as jobs

CASES = [
    (jobs.label_run_check, jobs.LABEL_RUN_CHECK_SQL),
    (jobs.read_label_pairs, jobs.READ_LABEL_PAIRS_SQL),
    (jobs.confusion_matrix, jobs.CONFUSION_MATRIX_SQL),
    (jobs.classification_report, jobs.CLASSIFICATION_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir", "small_dir"])
def test_matches_sql(spark, request, compare_with_sql, job, sql, folder):
    data_dir = request.getfixturevalue(folder)
    compare_with_sql(job(spark, data_dir), sql, data_dir)


def _lists_from_matrix(spark, matrix, run_id=1):
    """Label lists whose confusion matrix (rows truth, columns prediction, Jedi first) is ``matrix``."""
    names = ["Jedi", "Sith"]
    rows, line = [], 1
    for i, truth in enumerate(names):
        for j, pred in enumerate(names):
            for _ in range(matrix[i][j]):
                rows.append((run_id, "truth", line, truth))
                rows.append((run_id, "prediction", line, pred + (" " if line % 7 == 0 else "")))
                line += 1
    return spark.createDataFrame(rows, "run_id bigint, list_kind string, line_no int, label string")

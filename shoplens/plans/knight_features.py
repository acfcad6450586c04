"""Jobs over the labelled (``knight_train``) and unlabelled (``knight_test``) feature tables.

Features are every column but the ``knight_id`` key and the ``knight`` label. Labels are
compared exactly: only ``Jedi`` and ``Sith`` are classes.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.materialize import materialize
from shoplens.functions.quantiles import distribution_distances
from shoplens.operators import features as feat
from shoplens.operators import profiling, selection
from shoplens.session import scratch_path
from shoplens.sources.catalog import write_csv
from shoplens.tables import KNIGHT_TEST, KNIGHT_TRAIN, read_table

LOG = logging.getLogger(__name__)

KEY, TARGET = profiling.DEFAULT_KEY, profiling.DEFAULT_TARGET
SPLIT_RATIO, SPLIT_SEED = 0.8, 42

# The 30 skill columns of the feature tables, in table order.
SKILL_COLUMNS = [
    "sensitivity", "hability", "strength", "stims", "prescience", "recovery", "sprint", "power", "awareness",
    "attunement", "dexterity", "delay", "slash", "force", "lightsaber", "evade", "combo", "blocking", "agility",
    "reactivity", "repulse", "friendship", "mass", "survival", "midi_chlorien", "push", "deflection", "empowered",
    "burst", "grasping",
]


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, KNIGHT_TRAIN)


def validate_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitness checks of the labelled (target required) and unlabelled tables."""
    train = profiling.validation_checks(_train(spark, data_dir), "train", require_target=True)
    test = profiling.validation_checks(read_table(spark, data_dir, KNIGHT_TEST), "test", require_target=False)
    return train.unionByName(test)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per skill: missing values in both tables, and how far the unlabelled values are from the labelled ones."""
    tables = [_train(spark, data_dir), read_table(spark, data_dir, KNIGHT_TEST)]
    missing = [t.agg(*[F.avg((F.col(c).isNull() | F.isnan(c)).cast("double")).alias(c) for c in SKILL_COLUMNS]).first() for t in tables]
    distances = distribution_distances(*tables, SKILL_COLUMNS)
    rows = [(c, missing[0][c], missing[1][c], distances[c]) for c in SKILL_COLUMNS]
    return spark.createDataFrame(rows, "feature string, train_null_share double, test_null_share double, distance double")


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, type, rows and nulls of every labelled-table column."""
    return profiling.profile(_train(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each stored label value."""
    return profiling.class_distribution(_train(spark, data_dir))


def class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feature, per-class 20-bin histograms of the labelled table."""
    df = _train(spark, data_dir)
    return profiling.histograms(df, profiling.feature_columns(df), group=TARGET, groups=profiling.CLASSES)


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feature 20-bin histograms of the unlabelled table."""
    df = read_table(spark, data_dir, KNIGHT_TEST)
    return profiling.histograms(df, profiling.feature_columns(df))


def class_scatter_points(spark: SparkSession, data_dir: str, x: str = "Empowered", y: str = "Stims") -> DataFrame:
    """Two features per labelled row with its class."""
    return profiling.class_points(_train(spark, data_dir), x, y)


def unlabelled_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of two charts of the unlabelled table: one pair of features that separates classes and one that mixes them."""
    charts = [("separated", "empowered", "stims"), ("mixed", "push", "deflection")]
    points = F.array(*(F.struct(F.lit(chart).alias("chart"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")) for chart, x, y in charts))
    rows = read_table(spark, data_dir, KNIGHT_TEST).select(KEY, F.explode(points).alias("point"))
    return rows.select("point.chart", KEY, F.lit("Knight").alias("class"), "point.x", "point.y")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of the features and the encoded label."""
    df = _train(spark, data_dir)
    columns = profiling.feature_columns(df) + [TARGET]
    return feat.correlation_matrix(feat.encode_label(df, TARGET), columns)


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by absolute correlation with the label."""
    df = _train(spark, data_dir)
    return feat.target_correlation(df, profiling.feature_columns(df))


def scaling_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of the standardised features."""
    df = _train(spark, data_dir)
    columns = profiling.feature_columns(df)
    return feat.scaling_check(feat.standardize(df, columns), columns)


def normalize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feature tables scaled to the range 0 to 1, each by its own values; NaN counts as missing."""

    def scaled(df: DataFrame, dataset: str) -> DataFrame:
        columns = profiling.feature_columns(df)
        present = df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in columns})
        return feat.normalize(present, columns).withColumn("dataset", F.lit(dataset))

    both = scaled(_train(spark, data_dir), "train").unionByName(scaled(read_table(spark, data_dir, KNIGHT_TEST), "test"), allowMissingColumns=True)
    return both.select("dataset", *[c for c in both.columns if c != "dataset"])


def split_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact, seeded 80/20 split of the labelled rows."""
    return feat.split_dataset(_train(spark, data_dir), KEY, SPLIT_RATIO, SPLIT_SEED).select(KEY, "split")


def split_class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each stored label value within the training and the validation rows."""
    return profiling.class_distribution(feat.split_dataset(_train(spark, data_dir), KEY, SPLIT_RATIO, SPLIT_SEED), by=["split"]).select("split", "class", "count", "share")


def prepare_feature_sets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate, quarantine unusable labels, split and write the training and validation files.

    Writes ``train/``, ``validation/`` and ``quarantine/`` CSV folders (header, unscaled)
    and ``checks/`` with the validation report under ``out_dir`` (a new folder under the
    checkpoint location by default). Returns each row's split.
    """
    out_dir = out_dir or scratch_path(spark, "feature_sets")
    df = _train(spark, data_dir)
    checks = profiling.validation_checks(df, "train", require_target=True)
    for row in checks.collect():
        LOG.info("check %s (%s): passed=%s failing_rows=%s", row["check"], row["severity"], row["passed"], row["failing_rows"])
    write_csv(checks.coalesce(1), f"{out_dir}/checks")
    usable = df.where(profiling.is_class(TARGET))
    quarantined = df.where(~profiling.is_class(TARGET))
    split = materialize(feat.split_dataset(usable, KEY, SPLIT_RATIO, SPLIT_SEED))
    write_csv(split.where(F.col("split") == "train").drop("split"), f"{out_dir}/train")
    write_csv(split.where(F.col("split") == "validation").drop("split"), f"{out_dir}/validation")
    write_csv(quarantined, f"{out_dir}/quarantine")
    return split.select(KEY, "split").unionByName(quarantined.select(KEY, F.lit("quarantine").alias("split")))


def explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance share per principal component of the standardised features and label."""
    df = _train(spark, data_dir)
    features = profiling.feature_columns(df)
    labelled = feat.encode_label(df.where(profiling.is_class(TARGET)), TARGET)
    matrix, _ = selection.complete_correlation(labelled, features + [TARGET])
    return selection.explained_variance(spark, matrix)


def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """VIF and tolerance of every feature."""
    df = _train(spark, data_dir)
    return selection.variance_inflation(spark, df, profiling.feature_columns(df))


def select_by_vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features kept after dropping collinear ones until every VIF is below 5."""
    df = _train(spark, data_dir)
    return selection.select_by_vif(spark, df, profiling.feature_columns(df))


_SKILLS = ", ".join(SKILL_COLUMNS)
_CLASS = "knight IN ('Jedi', 'Sith')"


def _checks_sql(table: str, dataset: str, has_target: bool, require: bool) -> str:
    incomplete = " OR ".join(f"{c} IS NULL" for c in SKILL_COLUMNS)
    unknown = f"count(*) FILTER (WHERE knight IS NULL OR NOT ({_CLASS}))" if has_target else "0"
    target_ok = "true" if (has_target or not require) else "false"
    return f"""
SELECT '{dataset}' AS dataset, c."check", c.severity, c.passed, c.failing_rows::BIGINT AS failing_rows FROM (
  SELECT count(*) AS n, {unknown} AS unknown, count(*) FILTER (WHERE {incomplete}) AS incomplete FROM {table}) s,
LATERAL (VALUES ('not_empty', 'error', s.n > 0, 0), ('target_present', 'error', {target_ok}, 0),
                ('known_classes', 'error', s.unknown = 0, s.unknown),
                ('features_complete', 'warning', s.incomplete = 0, s.incomplete)) c("check", severity, passed, failing_rows)
"""


VALIDATE_FEATURE_TABLES_SQL = (
    _checks_sql("knight_train", "train", True, True) + " UNION ALL " + _checks_sql("knight_test", "test", False, False)
)

FEATURE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column, '{t}' AS dtype, count(*) AS rows, count(*) - count({c}) AS nulls FROM knight_train"
    for i, (c, t) in enumerate(
        [("knight_id", "bigint")] + [(c, "double") for c in SKILL_COLUMNS] + [("knight", "string")]
    )
)

CLASS_DISTRIBUTION_SQL = """
SELECT knight AS class, count(*) AS count, count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM knight_train WHERE knight IS NOT NULL GROUP BY knight
"""


def _histogram_sql(source: str, group: str) -> str:
    return f"""
WITH long AS (UNPIVOT (SELECT {group} AS grp, {_SKILLS} FROM {source}) ON {_SKILLS} INTO NAME feature VALUE value),
r AS (SELECT feature, grp,
             CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
             CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
      FROM long GROUP BY feature, grp),
w AS (SELECT *, (hi - lo) / 20.0 AS w FROM r),
b AS (SELECT l.feature, l.grp, floor((l.value - w.lo) / w.w) AS g, l.value, w.lo, w.w
      FROM long l JOIN w USING (feature, grp)),
c AS (SELECT feature, grp,
             least(greatest(CASE WHEN value < lo + g * w THEN g - 1 WHEN value >= lo + (g + 1) * w THEN g + 1 ELSE g END, 0), 19)::INTEGER AS bin,
             count(*) AS n
      FROM b GROUP BY ALL)
SELECT w.feature, w.grp AS class, t.bin::INTEGER AS bin, w.lo + t.bin * w.w AS lower, w.lo + (t.bin + 1) * w.w AS upper,
       coalesce(c.n, 0) AS count
FROM w CROSS JOIN range(0, 20) t(bin) LEFT JOIN c ON c.feature = w.feature AND c.grp = w.grp AND c.bin = t.bin
"""


CLASS_HISTOGRAMS_SQL = _histogram_sql(f"knight_train WHERE {_CLASS}", "knight")

FEATURE_HISTOGRAMS_SQL = (
    "SELECT feature, bin, lower, upper, count FROM (" + _histogram_sql("knight_test", "''") + ")"
)

CLASS_SCATTER_POINTS_SQL = f"SELECT knight_id, knight AS class, empowered AS x, stims AS y FROM knight_train WHERE {_CLASS}"

UNLABELLED_SCATTER_POINTS_SQL = """
SELECT 'separated' AS chart, knight_id, 'Knight' AS class, empowered AS x, stims AS y FROM knight_test
UNION ALL SELECT 'mixed', knight_id, 'Knight', push, deflection FROM knight_test
"""


def _normalized_sql(table: str, dataset: str, label: str) -> str:
    present = ", ".join(f"CASE WHEN NOT isnan({c}) THEN {c} END AS {c}" for c in SKILL_COLUMNS)
    scaled = ", ".join(f"CASE WHEN min({c}) OVER () = max({c}) OVER () THEN {c} ELSE ({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) END AS {c}" for c in SKILL_COLUMNS)
    return f"SELECT '{dataset}' AS dataset, knight_id, {scaled}, knight FROM (SELECT knight_id, {present}, {label} AS knight FROM {table})"


NORMALIZE_FEATURES_SQL = _normalized_sql("knight_train", "train", "knight") + " UNION ALL " + _normalized_sql("knight_test", "test", "NULL")

_LONG_WITH_TARGET = f"""
long AS (UNPIVOT (SELECT knight_id, {_SKILLS},
                  CASE knight WHEN 'Jedi' THEN 0.0 WHEN 'Sith' THEN 1.0 END AS knight FROM knight_train)
         ON {_SKILLS}, knight INTO NAME feature VALUE value)
"""

CORRELATION_MATRIX_SQL = f"""
WITH {_LONG_WITH_TARGET}
SELECT a.feature AS feature_a, b.feature AS feature_b,
       CASE WHEN regr_sxx(b.value, a.value) > 0 AND regr_syy(b.value, a.value) > 0
            THEN regr_sxy(b.value, a.value) / sqrt(regr_sxx(b.value, a.value) * regr_syy(b.value, a.value)) END AS r
FROM long a JOIN long b ON a.knight_id = b.knight_id
GROUP BY a.feature, b.feature
"""

TARGET_CORRELATION_SQL = f"""
WITH {_LONG_WITH_TARGET}
SELECT a.feature,
       CASE WHEN a.feature = 'knight' THEN 1.0
            WHEN regr_sxx(b.value, a.value) > 0 AND regr_syy(b.value, a.value) > 0
            THEN abs(regr_sxy(b.value, a.value) / sqrt(regr_sxx(b.value, a.value) * regr_syy(b.value, a.value))) END AS abs_r
FROM long a JOIN long b ON a.knight_id = b.knight_id AND b.feature = 'knight'
GROUP BY a.feature ORDER BY abs_r DESC
"""

SCALING_CHECK_SQL = f"""
WITH long AS (UNPIVOT (SELECT {_SKILLS} FROM knight_train) ON {_SKILLS} INTO NAME feature VALUE value),
s AS (SELECT feature, avg(value) AS m, stddev_samp(value) AS sd, min(value) AS lo, max(value) AS hi FROM long GROUP BY feature),
z AS (SELECT l.feature, CASE WHEN s.lo = s.hi THEN l.value ELSE (l.value - s.m) / s.sd END AS v FROM long l JOIN s USING (feature))
SELECT feature AS column, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, max(v) AS max FROM z GROUP BY feature
"""

_SKILLS = ", ".join(SKILL_COLUMNS)
_PRESENT_SKILLS = ", ".join(f"CASE WHEN NOT isnan({c}) THEN {c} END AS {c}" for c in SKILL_COLUMNS)

FEATURE_DRIFT_SQL = f"""
WITH train AS (SELECT feature, v FROM (SELECT {_PRESENT_SKILLS} FROM knight_train) UNPIVOT INCLUDE NULLS (v FOR feature IN ({_SKILLS}))),
     test AS (SELECT feature, v FROM (SELECT {_PRESENT_SKILLS} FROM knight_test) UNPIVOT INCLUDE NULLS (v FOR feature IN ({_SKILLS}))),
     steps AS (SELECT feature, v, count(*) FILTER (t) AS a, count(*) FILTER (NOT t) AS b
               FROM (SELECT *, true AS t FROM train UNION ALL SELECT *, false FROM test) WHERE v IS NOT NULL GROUP BY ALL),
     shares AS (SELECT feature, sum(a) OVER w / sum(a) OVER p AS a, sum(b) OVER w / sum(b) OVER p AS b
                FROM steps WINDOW w AS (PARTITION BY feature ORDER BY v), p AS (PARTITION BY feature))
SELECT feature, (SELECT avg((v IS NULL)::INT) FROM train t WHERE t.feature = s.feature) AS train_null_share,
       (SELECT avg((v IS NULL)::INT) FROM test t WHERE t.feature = s.feature) AS test_null_share, max(abs(a - b)) AS distance
FROM shares s GROUP BY feature
"""

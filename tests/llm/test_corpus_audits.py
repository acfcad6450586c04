"""Filter overlap, differences between sources and host rules, against SQL and hand-made rows."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from shoplens.llm import filter_audit, host_rules, queries, source_divergence
from tests.conftest import assert_rows_equal

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, page string, n long"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"

# Made up for these tests: nulls, equal texts, other scripts, symbols and one long text.
ODD_TEXTS = [
    None, "", " \t\r\n", "Plain words here", "Plain words here", "plain  words here", "a b c a b c a b c", "one\none\n\none\ntwo",
    "ÄÖ naïve ÉCOLE école", "價格 100 # 價格", "LOUD WORDS $5 | #7", "x" * 5_000, "word " * 30_000, "a b c d a b c e b c d",
]


@pytest.fixture
def odd_documents(spark):
    rows = []
    for i, text in enumerate(ODD_TEXTS * 12):
        rows.append((i, text, ["en", None, ""][i % 3], ["a.example", "b.example", None][i // 14 % 3], "p", i))
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA)


def expected(sql, documents, labels=None):
    con = duckdb.connect()
    for name, df in (("documents", documents), ("labels", labels)):
        if df is not None:
            con.register(name, df.toArrow())
    return con.execute(sql).fetchall()


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_tables_match_sql(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    documents, labels = (spark.read.parquet(f"{data}/{t}.parquet") for t in ("documents", "labels"))
    assert_rows_equal(rows(queries.filter_interactions(spark, data)), expected(queries.FILTER_INTERACTIONS_SQL, documents, labels))
    assert_rows_equal(rows(queries.diverging_sources(spark, data)), expected(queries.DIVERGING_SOURCES_SQL, documents))
    assert_rows_equal(rows(queries.host_quality(spark, data).drop("kept")), expected(queries.HOST_QUALITY_FIGURES_SQL, documents))


def test_odd_texts_match_sql(spark, odd_documents):
    labels = spark.createDataFrame([(0, 1, 0), (3, 1, 1), (18, 1, None), (31, None, 1), (9_999, 1, 1)], LABEL_SCHEMA)
    assert_rows_equal(rows(filter_audit.audit_filters(odd_documents, labels)), expected(queries.FILTER_INTERACTIONS_SQL, odd_documents, labels))
    assert_rows_equal(rows(source_divergence.source_divergence(odd_documents)), expected(queries.DIVERGING_SOURCES_SQL, odd_documents))
    figures = host_rules.judge_documents(odd_documents).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert_rows_equal(rows(figures), expected(queries.HOST_QUALITY_FIGURES_SQL, odd_documents))


def test_a_full_sketch_changes_nothing(spark, odd_documents, monkeypatch):
    labels = spark.createDataFrame([(3, 1, 1)], LABEL_SCHEMA)
    before = rows(filter_audit.audit_filters(odd_documents, labels))
    monkeypatch.setattr(filter_audit, "sketch_cells", lambda text_hash, pages: (F.lit(0), F.array(F.lit(7))))
    assert_rows_equal(rows(filter_audit.audit_filters(odd_documents, labels)), before)


def test_the_sketch_clears_unique_texts(spark):
    texts = spark.range(20_000).select(F.concat(F.lit("text "), F.least("id", F.lit(19_900)).cast("string")).alias("text"))
    hashed = texts.withColumn("text_hash", F.xxhash64("text"))
    suspects = filter_audit.possible_repeats(hashed, filter_audit.repeated_cells(hashed, 16), 16)
    assert suspects.where("text = 'text 19900'").count() == 100
    assert suspects.count() < 100 + 600


def test_words_that_share_a_digest_are_counted_apart(spark, odd_documents):
    exact = rows(source_divergence.source_divergence(odd_documents))
    crowded = source_divergence.source_divergence(odd_documents, digest=lambda term: F.pmod(F.xxhash64(term), F.lit(3)))
    assert_rows_equal(rows(crowded), exact)


def test_bad_hosts_take_their_documents_along(spark):
    good, bad = " ".join(f"word{i}" for i in range(60)), "too short"
    made_up = [(f"https://User@Good.example:80/{i}", good if i % 10 else bad) for i in range(60)]
    made_up += [(f"http://bad.example/{i}", bad if i % 10 else good) for i in range(60)]
    made_up += [("tiny.example", bad), (None, good), ("", bad)]
    docs = spark.createDataFrame([(i, text, address) for i, (address, text) in enumerate(made_up)], "doc_id long, text string, source string")
    judged = host_rules.judge_documents(docs)
    by_host = {r["host"]: (r["kept"], r["rejected"]) for r in judged.groupBy("host").agg(F.count_if("kept").alias("kept"), F.max("host_rejected").alias("rejected")).collect()}
    assert by_host["good.example"] == (54, False)
    assert by_host["bad.example"] == (0, True)
    assert by_host[None] == (1, False)


def test_rates_of_small_hosts_are_shrunk(spark):
    counts = [("big", 1_000, 100), ("other", 1_000, 300), ("one", 1, 1)]
    judged = spark.createDataFrame(counts, "host string, n int, fail int").select("host", F.explode(F.sequence(F.lit(1), "n")).alias("i"), "fail")
    judged = judged.select("host", *[(F.col("i") <= F.col("fail")).alias(rule) for rule in host_rules.RULES])
    rates = {r["host"]: r["rate"] for r in host_rules.host_verdicts(judged).where("rule = 'symbols'").collect()}
    assert abs(rates["big"] - 0.1) < 0.01 and abs(rates["other"] - 0.3) < 0.01
    assert 0.2 < rates["one"] < 0.5


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCUMENT_SCHEMA)
    labels = spark.createDataFrame([], LABEL_SCHEMA)
    assert filter_audit.audit_filters(none, labels).count() == 0
    assert source_divergence.source_divergence(none).count() == 0
    assert host_rules.judge_documents(none).count() == 0

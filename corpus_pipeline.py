"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and works on all
documents that the step before it kept; all but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.joins import broadcast_if_small
from shoplens.llm import benchmark_leaks, near_duplicates, packing, secret_scan, toxicity
from shoplens.llm.queries import byte_bpe_vocabulary
from shoplens.llm.stored import stored
from shoplens.tables import read_table


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id is not among ``dropped``; few ids are broadcast, many are joined by shuffle."""
    return docs.join(broadcast_if_small(stored(dropped.select("doc_id").distinct())), "doc_id", "left_anti").select(docs.columns)


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a model learned from all labels takes for toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of near copies."""
    return without(docs, near_duplicates.near_duplicate_groups(docs).where("not kept"))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    return without(docs, benchmark_leaks.find_leaks(docs, read_table(spark, data_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    return secret_scan.redact_secrets(docs, secret_scan.scan_models(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents into single-document training sequences of token ids."""
    return packing.pack_documents(docs, byte_bpe_vocabulary())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark_leaks", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; every stage's result is written before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)

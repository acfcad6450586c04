"""The operators of this subpackage applied to the stored tables of a data folder.

Every function takes ``(spark, data_dir)``, works on the whole table and returns its result
with the digests that a consumer compares.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    addressable_codes, benchmark_leaks, code_length, filter_audit, host_rules, language_mixture, main_text, near_duplicates, packing, secret_scan,
    source_divergence, toxicity, vector_duplicates,
)
from shoplens.session import scratch_path
from shoplens.tables import read_table

DOCUMENTS = "documents"
LABELS = "labels"
BENCHMARK = "benchmark"
PAGES = "pages"
EMBEDDINGS = "embeddings"


def byte_bpe_vocabulary() -> str:
    """The 50,257-entry byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(parts: int) -> Column:
    """Documents that no model learns labels from: one in ``parts``, by checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == 1


def token_store_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read them back and return each one's place and checksum."""
    path = scratch_path(spark, "token-store")
    addressable_codes.write_token_store(read_table(spark, data_dir, DOCUMENTS), path, byte_bpe_vocabulary())
    stored = addressable_codes.read_token_store(spark, path)
    return stored.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into single-document sequences and return each piece's place and checksum."""
    packed = packing.pack_documents(read_table(spark, data_dir, DOCUMENTS), byte_bpe_vocabulary())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near copies among all documents at a Jaccard similarity of 0.75 on five-word shingles."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, DOCUMENTS))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity with a model learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    known = ~held_out(3)
    model = toxicity.fit_toxicity(docs.where(known), read_table(spark, data_dir, LABELS).where(known))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out(3).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find secrets in all documents; the character models learn from the same documents."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    found = secret_scan.find_secrets(docs, secret_scan.scan_models(docs))
    counts = [F.size(kind).cast("long").alias(f"n_{kind}") for kind in secret_scan.KINDS]
    base = F.sha2(secret_scan.span_list("assign", "access", "hex"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, base, secret_scan.span_list(*secret_scan.KINDS).alias("spans"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of documents and benchmark questions that the documents hold, also re-parameterised."""
    return benchmark_leaks.find_leaks(read_table(spark, data_dir, DOCUMENTS), read_table(spark, data_dir, BENCHMARK))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every stored web page and its length in code points."""
    return main_text.extract_main_text(read_table(spark, data_dir, PAGES)).withColumn("n_chars", F.char_length("text").cast("long"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of all documents under models learned from four fifths of them."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    scored = code_length.score_documents(docs, docs.where(~held_out(5)))
    return scored.select("doc_id", held_out(5).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language and language mixture of all documents, learned from two thirds of them."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    found = language_mixture.detect_languages(docs, language_mixture.fit_languages(docs.where(~held_out(3))))
    return found.select("doc_id", held_out(3).alias("held_out"), "lang_pred", "score", "mixture")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all stored vectors that are linked by a cosine of at least 0.9."""
    return vector_duplicates.similar_vectors(read_table(spark, data_dir, EMBEDDINGS))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in every order of applying them."""
    return filter_audit.audit_filters(read_table(spark, data_dir, DOCUMENTS), read_table(spark, data_dir, LABELS))


def diverging_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words."""
    return source_divergence.source_divergence(read_table(spark, data_dir, DOCUMENTS))


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures of all documents, and which to keep by their own quality and that of their host."""
    judged = host_rules.judge_documents(read_table(spark, data_dir, DOCUMENTS))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS t,
         list_filter(regexp_split_to_array(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words
  FROM documents),
masks AS (
  SELECT doc_id, part,
         (len(words) < 50)::INT + 2 * (100 * len(list_distinct(words)) < 65 * len(words))::INT
         + 4 * (100 * length(regexp_replace(t, '[^A-Z]', '', 'g')) > 5 * length(t))::INT
         + 8 * regexp_matches(t, '[#$%&*|]')::INT
         + 16 * (doc_id > min(doc_id) OVER (PARTITION BY t))::INT AS mask
  FROM texts),
counts AS (
  SELECT part, mask, count(*) AS n, count(*) FILTER (quality = 1) AS good, count(*) FILTER (toxic = 1) AS toxic
  FROM masks LEFT JOIN labels USING (doc_id) GROUP BY ALL),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS l, unnest([1, 2, 4, 8, 16]) AS bit),
orders AS (
  SELECT a.l || b.l || c.l || d.l || e.l AS filter_order, [a.bit, b.bit, c.bit, d.bit, e.bit] AS bits
  FROM letters a, letters b, letters c, letters d, letters e WHERE a.bit | b.bit | c.bit | d.bit | e.bit = 31),
steps AS (
  SELECT filter_order, step, bits[step] AS bit, coalesce(list_sum(bits[1:step - 1]), 0)::INT AS before
  FROM orders, range(1, 6) r(step)),
effects AS (
  SELECT part, filter_order, step::INT AS step, bit,
         coalesce(sum(n) FILTER (mask & (bit | before) = 0), 0)::BIGINT AS kept,
         coalesce(sum(n) FILTER (mask & bit > 0 AND mask & before = 0), 0)::BIGINT AS removed,
         coalesce(sum(n) FILTER (mask & bit > 0 AND mask & before > 0), 0)::BIGINT AS redundant,
         coalesce(sum(n) FILTER (mask = bit), 0)::BIGINT AS unique_fails,
         coalesce(sum(good) FILTER (mask & bit > 0 AND mask & before = 0), 0)::BIGINT AS good_lost,
         coalesce(sum(toxic) FILTER (mask & bit > 0 AND mask & before = 0), 0)::BIGINT AS toxic_lost
  FROM counts, steps GROUP BY ALL)
SELECT * EXCLUDE (bit), (sum(removed) OVER (PARTITION BY part, bit))::BIGINT AS shapley FROM effects
"""

DIVERGING_SOURCES_SQL = r"""
WITH found AS (
  SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         unnest(regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                   '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS item
  FROM documents),
kept AS (SELECT lang, item, count(*) AS lang_n FROM found GROUP BY ALL HAVING count(DISTINCT doc_id) >= 10),
groups AS (SELECT DISTINCT coalesce(lang, '') AS lang, coalesce(source, '') AS source FROM documents),
counts AS (SELECT lang, source, item, count(*) AS n FROM found GROUP BY ALL),
dense AS (
  SELECT g.lang, g.source, k.item, coalesce(c.n, 0) AS n, k.lang_n,
         sum(coalesce(c.n, 0)) OVER (PARTITION BY g.lang, g.source) AS total,
         sum(k.lang_n) OVER (PARTITION BY g.lang, g.source) AS lang_total, count(*) OVER (PARTITION BY g.lang, g.source) AS v
  FROM groups g JOIN kept k USING (lang) LEFT JOIN counts c ON c.lang = g.lang AND c.source = g.source AND c.item = k.item),
shares AS (
  SELECT lang, source, item, n, 1 + (1000000000::HUGEINT * (n + 2)) // (total + 2 * v) AS p,
         1 + (1000000000::HUGEINT * (lang_n + 2)) // (lang_total + 2 * v) AS q
  FROM dense),
pairs AS (
  SELECT g.lang, g.source, h.source AS item, coalesce(sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)), 0)::BIGINT AS value
  FROM groups g JOIN groups h ON g.lang = h.lang AND g.source <> h.source
  LEFT JOIN shares a ON a.lang = g.lang AND a.source = g.source
  LEFT JOIN shares b ON b.lang = h.lang AND b.source = h.source AND b.item = a.item
  GROUP BY ALL),
ranked AS (
  SELECT lang, source, 'pair' AS part, item, value, row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank FROM pairs
  UNION ALL
  SELECT lang, source, 'term', item, ((p - q) * (p - q) // (p + q))::BIGINT AS value,
         row_number() OVER (PARTITION BY lang, source ORDER BY (p - q) * (p - q) // (p + q) DESC, item)
  FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value, rank::INT AS rank FROM ranked WHERE part = 'pair' OR rank <= 10
"""

HOST_QUALITY_FIGURES_SQL = r"""
WITH texts AS (
  SELECT doc_id, coalesce(text, '') AS t, string_split(coalesce(text, ''), chr(10)) AS all_lines,
         list_filter(regexp_split_to_array(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words
  FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS i FROM texts),
triples AS (
  SELECT doc_id, i, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS triple FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY i)),
windows AS (SELECT doc_id, i, count(*) OVER (PARTITION BY doc_id, triple) AS copies FROM triples WHERE triple IS NOT NULL),
repeated AS (
  SELECT doc_id, count(DISTINCT i + j) AS n FROM windows, range(0, 3) r(j) WHERE copies > 1 GROUP BY doc_id)
SELECT doc_id, len(words)::BIGINT AS n_words, length(regexp_replace(t, '[\x20\x09-\x0D]', '', 'g'))::BIGINT AS word_chars,
       length(regexp_replace(t, '[^#*$%&|<>]', '', 'g'))::BIGINT AS n_symbols,
       (len(list_filter(all_lines, lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')))
        - len(list_distinct(list_filter(all_lines, lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')))))::BIGINT AS n_dup_lines,
       coalesce(n, 0)::BIGINT AS n_repeat_words,
       len(words) < 50 OR 100 * coalesce(n, 0) > 50 * len(words) AS base_failed
FROM texts LEFT JOIN repeated USING (doc_id)
"""

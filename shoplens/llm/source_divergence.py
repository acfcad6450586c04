"""How the sources of a language differ in their choice of words.

Words are counted per language and source. Each word's share is compared between a source and
every other source of its language, and between a source and its whole language.

Only 64-bit digests of the words are shuffled for counting. The smallest and largest word of
every digest show whether two words share it; such words then get numbers of their own, so every
count is exact. The words themselves come back only for the few rows that are reported.

Defined cases: a null text, language or source is the empty string. A source without words, and a
language without common words, still has its rows. Equal rows count as often as they occur. An
empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.joins import broadcast_if_small
from shoplens.llm.stored import stored
from shoplens.llm.text_units import LOWER, prepare_workers, text_bytes, text_slices

MIN_DOCUMENTS = 10
TOP_TERMS = 10

# Shares are whole numbers out of this, with ``PRIOR`` added to each word's count.
SCALE = 1_000_000_000
PRIOR = 2

# Counted rows that one task compares between all sources of a language.
BLOCK_ROWS = 100_000

ABSENT = -1

# Counts that a task holds in memory to add them up before they are written.
HELD_ROWS = 1_000_000

# Letters and all bytes of other scripts make up words.
IN_TERM = np.zeros(256, bool)
IN_TERM[[b for b in range(256) if b >= 0x80 or chr(b).isalpha()]] = True

GROUP = ["lang", "source"]
TERM = ["digest", "variant"]
COUNT_SCHEMA = "lang string, source string, term string, n long, docs long"
PAIR_SCHEMA = "lang string, source string, item string, value long"


def _terms(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts, lower-cased in A-Z, and the text of each word."""
    data, offsets = text_bytes(column)
    inside = IN_TERM[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    bounds = offsets[1:-1]
    bounds = bounds[bounds < len(data)]
    first[bounds] = inside[bounds]
    kept = np.cumsum(inside)
    starts = np.flatnonzero(first)
    ends = np.append(kept[starts] - 1, kept[-1] if len(kept) else 0)
    letters = LOWER[data[inside]]
    terms = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters)])
    return terms, np.searchsorted(offsets, starts, "right") - 1


def _slice_counts(batch: pa.RecordBatch) -> pa.Table:
    """Occurrences and documents per language, source and word of a few texts."""
    terms, text = _terms(batch.column("text"))
    coded = terms.dictionary_encode()
    size = max(1, len(coded.dictionary))
    keys = pa.table({c: batch.column(c).cast(pa.large_string()) for c in GROUP})
    groups = keys.group_by(GROUP).aggregate([])
    place = {pair: i for i, pair in enumerate(zip(*(groups.column(c).to_pylist() for c in GROUP)))}
    group = np.array([place[pair] for pair in zip(*(keys.column(c).to_pylist() for c in GROUP))], np.int64)
    per_text, n = np.unique(text * size + coded.indices.to_numpy(), return_counts=True)
    found, where = np.unique(group[per_text // size] * size + per_text % size, return_inverse=True)
    counts = {"n": np.bincount(where, n, len(found)).astype(np.int64), "docs": np.bincount(where, minlength=len(found)).astype(np.int64)}
    pairs = groups.take(found // size)
    return pa.table({**{c: pairs.column(c) for c in GROUP}, "term": coded.dictionary.take(found % size), **counts})


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of a task's texts, added up while at most about ``HELD_ROWS`` of them are held."""
    held, rows = [], 0

    def added_up() -> pa.Table:
        summed = pa.concat_tables(held).group_by([*GROUP, "term"]).aggregate([("n", "sum"), ("docs", "sum")])
        return summed.rename_columns([*GROUP, "term", "n", "docs"])

    def written(table: pa.Table) -> Iterator[pa.RecordBatch]:
        return iter(table.cast(pa.schema([*[(c, pa.string()) for c in [*GROUP, "term"]], ("n", pa.int64()), ("docs", pa.int64())])).to_batches(100_000))

    for batch in text_slices(batches, "text"):
        held.append(_slice_counts(batch))
        rows += held[-1].num_rows
        if rows > HELD_ROWS:
            held = [added_up()]
            rows = held[0].num_rows
            if rows > HELD_ROWS // 2:
                yield from written(held[0])
                held, rows = [], 0
    if held:
        yield from written(added_up())


def split_digests(counts: DataFrame) -> DataFrame:
    """Add ``variant``: 0, or a number of its own for each of several words with one ``digest``."""
    spellings = counts.groupBy("digest").agg(F.min("term").alias("least"), F.max("term").alias("most"))
    shared = stored(spellings.where("least <> most").select("digest"))
    words = counts.join(broadcast_if_small(shared), "digest", "left_semi").select("digest", "term").distinct()
    numbered = stored(words.select("*", F.row_number().over(Window.partitionBy("digest").orderBy("term")).alias("variant")))
    return counts.join(broadcast_if_small(numbered), ["digest", "term"], "left").fillna(0, "variant")


def _share(n: str, total: str) -> Column:
    """Share of a word with ``n`` of ``total`` occurrences, in exact whole numbers."""
    return F.expr(f"1 + (CAST({n} + {PRIOR} AS DECIMAL(20,0)) * {SCALE}) DIV ({total} + {PRIOR} * terms)")


def _compare_sources(block: pd.DataFrame) -> pd.DataFrame:
    """Divergence of every two sources of a language over one block of words.

    Rows with variant ``ABSENT`` give the share of a word that the source does not have.
    """
    absent = block[block.variant == ABSENT].sort_values("source")
    present = block[block.variant != ABSENT]
    names = absent.source.to_numpy()
    values = np.zeros((len(names), len(names)), np.int64)
    if len(present):
        row = np.searchsorted(names, present.source.to_numpy())
        _, column = np.unique(present[TERM].to_numpy(np.int64), axis=0, return_inverse=True)
        order = np.argsort(column, kind="stable")
        row, column, share = row[order], column[order], present.share.to_numpy(np.int64)[order]
        width = max(1, (8 << 20) // (8 * len(names)))
        for start in range(0, int(column[-1]) + 1, width):
            a, b = np.searchsorted(column, [start, start + width])
            shares = np.repeat(absent.share.to_numpy(np.int64)[:, None], min(width, int(column[-1]) + 1 - start), axis=1)
            shares[row[a:b], column[a:b] - start] = share[a:b]
            for i in range(len(names)):
                gap = shares[i + 1 :] - shares[i]
                values[i, i + 1 :] += (gap * gap // (shares[i + 1 :] + shares[i])).sum(axis=1)
    values += values.T
    i, j = np.nonzero(~np.eye(len(names), dtype=bool))
    return pd.DataFrame({"lang": block.lang.iloc[0], "source": names[i], "item": names[j], "value": values[i, j]})


def source_divergence(docs: DataFrame, digest: Callable[[str], Column] = F.xxhash64) -> DataFrame:
    """Rows ``(lang, source, part, item, value, rank)`` for every language and source of ``docs``.

    Part ``pair`` ranks the other sources of the language by their distance; part ``term`` gives the
    ten words that set the source apart from its language. Words count if at least ten documents of
    the language have them. ``digest`` gives the 64-bit number of a column of words.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in [*GROUP, "text"]])
    counts = stored(texts.mapInArrow(_count_terms, COUNT_SCHEMA)).withColumn("digest", digest("term"))

    words = split_digests(counts)
    summed = words.groupBy(*GROUP, *TERM).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    in_language = Window.partitionBy("lang", *TERM)
    kept = stored(
        summed.select("*", F.sum("docs").over(in_language).alias("lang_docs"), F.sum("n").over(in_language).alias("lang_n"))
        .where(F.col("lang_docs") >= MIN_DOCUMENTS)
        .select(*GROUP, *TERM, "n", "lang_n")
    )
    languages = kept.groupBy("lang", *TERM).agg(F.max("lang_n").alias("n")).groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_total"))
    groups = texts.select(*GROUP).distinct().join(kept.groupBy(*GROUP).agg(F.sum("n").alias("total")), GROUP, "left").join(languages, "lang", "left")
    groups = stored(groups.fillna(0, ["total", "terms", "lang_total"]))
    known = kept.join(broadcast_if_small(groups), GROUP).select(
        *GROUP, *TERM, _share("n", "total").alias("share"), _share("lang_n", "lang_total").alias("lang_share")
    )

    blocks = 1 + kept.count() // BLOCK_ROWS
    absent = groups.select(
        *GROUP, F.lit(0).cast("long").alias("digest"), F.lit(ABSENT).alias("variant"),
        F.when(F.col("terms") > 0, _share("0", "total")).otherwise(0).alias("share"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
    )
    present = known.select(*GROUP, *TERM, "share", F.pmod("digest", F.lit(blocks)).cast("int").alias("block"))
    partial = present.unionByName(absent).groupBy("lang", "block").applyInPandas(_compare_sources, PAIR_SCHEMA)
    pairs = partial.groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))

    gap = "(share - lang_share)"
    above = known.where("share > lang_share").withColumn("value", F.expr(f"({gap} * {gap}) DIV (share + lang_share)"))
    by_value = Window.partitionBy(*GROUP).orderBy(F.desc("value"))
    top = stored(above.withColumn("place", F.rank().over(by_value)).where(F.col("place") <= TOP_TERMS).select(*GROUP, *TERM, "value"))
    wanted = broadcast_if_small(top.select(*TERM).distinct())
    spellings = stored(words.join(wanted, TERM, "left_semi").select(*TERM, F.col("term").alias("item")).distinct())
    terms = top.join(broadcast_if_small(spellings), TERM).select(*GROUP, "item", "value")

    ranked = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    out = []
    for part, rows in (("pair", pairs), ("term", terms)):
        out.append(rows.select(*GROUP, F.lit(part).alias("part"), "item", "value", F.row_number().over(ranked).alias("rank")))
    return out[0].unionByName(out[1].where(F.col("rank") <= TOP_TERMS))

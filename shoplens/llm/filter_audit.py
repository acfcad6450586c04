"""How quality filters overlap: what each one removes, in every order of applying them.

Five filters judge whole texts. ``A`` takes too few words, ``B`` few distinct words, ``C`` many
capital letters, ``D`` odd symbols, ``E`` texts that an earlier document already has.

Only ``E`` needs texts to meet. A counting Bloom sketch of all texts goes first: a text with a
cell that no other text hits is unique for certain. Only the rest are grouped by their full text
to find the smallest id of each, so a hash never decides. The filters that a document fails form
a five-bit mask. Counts per mask add up, and every order of the filters is read from them.

Defined cases: a null text is empty, and a null group is the empty string. A document without an
id is never a repeat. Rows with the same id and text are not repeats of each other. A label row
without an id is ignored; of several labels for one id, any 1 counts. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.joins import broadcast_if_small
from shoplens.llm.stored import stored
from shoplens.llm.text_units import prepare_workers

FILTERS = "ABCDE"
MASKS = np.arange(1 << len(FILTERS))
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
SYMBOLS = r"[#$%&*|]"
SPACES = r"[\x20\x09-\x0D]+"

# A page of the sketch has as many cells as one of Spark's bitmaps. With 2,048 documents a page,
# one unique text in about 70 looks repeated. All pages take at most 128 MB, which every task gets;
# beyond 67 million documents they fill up and clear fewer texts, without any effect on results.
PAGE_CELLS = 32_768
DOCUMENTS_PER_PAGE = 2_048
MAX_PAGES = 32_768

COUNTS = ["documents", "good", "toxic"]
AUDIT_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def failed_text_filters(text: Column) -> Column:
    """Mask of the filters A to D that a text fails; A is the lowest bit."""

    def judged(words: Column) -> Column:
        n = F.size(words)
        capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long")
        fails = [
            n < MIN_WORDS,
            F.size(F.array_distinct(words)).cast("long") * 100 < n.cast("long") * MIN_DISTINCT_PERCENT,
            capitals * 100 > F.char_length(text).cast("long") * MAX_CAPITAL_PERCENT,
            text.rlike(SYMBOLS),
        ]
        return sum((F.when(fail, 1 << bit).otherwise(0) for bit, fail in enumerate(fails)), F.lit(0))

    return F.transform(F.array(F.array_remove(F.split(text, SPACES), "")), judged)[0]


def sketch_cells(text_hash: Column, pages: int) -> tuple[Column, Column]:
    """The page of a text and its one or two cells there."""
    cell = [F.shiftrightunsigned(text_hash, shift).bitwiseAND(PAGE_CELLS - 1) for shift in (16, 32)]
    return text_hash.bitwiseAND(pages - 1), F.array_distinct(F.array(*cell))


def repeated_cells(hashes: DataFrame, pages: int) -> DataFrame:
    """The merged counting sketch, reduced to one bitmap a page of the cells that two or more texts hit.

    Every task counts its own texts' cells first; Spark adds these counts up.
    """
    page, cells = sketch_cells(F.col("text_hash"), pages)
    counters = hashes.select(page.alias("page"), F.explode(cells).alias("cell")).groupBy("page", "cell").count()
    return counters.where("count > 1").groupBy("page").agg(F.bitmap_construct_agg("cell").alias("repeated"))


def possible_repeats(docs: DataFrame, sketch: DataFrame, pages: int) -> DataFrame:
    """The rows whose cells are all hit more than once; ``docs`` has their ``text_hash``."""
    page, cells = sketch_cells(F.col("text_hash"), pages)

    def is_repeated(cell: Column) -> Column:
        byte = F.conv(F.hex(F.substring("repeated", (cell / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
        return F.getbit(byte, (cell % 8).cast("int"))

    marked = docs.withColumn("page", page).join(F.broadcast(sketch), "page")
    return marked.where(F.forall(cells, lambda cell: is_repeated(cell) == 1)).select(docs.columns)


def mask_counts(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Documents per ``part`` and mask of failed filters: all, those of good quality and toxic ones."""
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.coalesce(F.col(part), F.lit("")).alias("part"), text.alias("text")).withColumn("text_hash", F.xxhash64("text"))
    judged = stored(texts.select("doc_id", "part", "text_hash", failed_text_filters(F.col("text")).alias("mask")))

    wanted = max(1, judged.count() // DOCUMENTS_PER_PAGE)
    pages = min(MAX_PAGES, 1 << (wanted - 1).bit_length())
    sketch = stored(repeated_cells(judged, pages))
    firsts = stored(possible_repeats(texts, sketch, pages).groupBy("text").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct())

    repeats = possible_repeats(judged, sketch, pages).where("doc_id IS NOT NULL").select("doc_id").distinct()
    repeats = repeats.join(broadcast_if_small(firsts), "doc_id", "left_anti").withColumn("repeat", F.lit(1 << FILTERS.index("E")))
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    joined = judged.join(broadcast_if_small(stored(repeats)), "doc_id", "left").join(broadcast_if_small(marks), "doc_id", "left")
    return joined.groupBy("part", (F.col("mask") + F.coalesce("repeat", F.lit(0))).alias("mask")).agg(
        F.count(F.lit(1)).alias("documents"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")
    )


def _steps() -> pd.DataFrame:
    """Every order of the filters and every step in it, with the masks of the filters applied before and now."""
    rows = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            rows.append(("".join(order), step, before, bit))
            before |= bit
    return pd.DataFrame(rows, columns=["filter_order", "step", "before", "bit"])


def _expand(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All orders and steps for parts whose counts lie in arrays with one place a mask."""
    steps = _steps()
    before, bit = steps.before.to_numpy()[:, None], steps.bit.to_numpy()[:, None]
    fails, failed_before = (MASKS & bit) != 0, (MASKS & before) != 0
    removed = fails & ~failed_before
    roles = {
        "kept": ("documents", ~fails & ~failed_before),
        "removed": ("documents", removed),
        "redundant": ("documents", fails & failed_before),
        "unique_fails": ("documents", MASKS == bit),
        "good_lost": ("good", removed),
        "toxic_lost": ("toxic", removed),
    }
    every_order = {b: removed[steps.bit == b].sum(axis=0) for b in steps.bit.unique()}
    roles["shapley"] = ("documents", np.stack([every_order[b] for b in steps.bit]))
    for frame in frames:
        for row in frame.itertuples(index=False):
            out = steps[["filter_order", "step"]].copy()
            out.insert(0, "part", row.part)
            for name, (count, role) in roles.items():
                out[name] = role.astype(np.int64) @ np.asarray(getattr(row, count), np.int64)
            yield out


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Effect of each filter at each place of all 120 orders, per value of the column ``part``.

    ``docs`` has ``doc_id``, ``text`` and ``part``; ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``. ``shapley`` sums over all orders what the filter removes there, so divided by 120
    it is the filter's fair share of all removals.
    """
    prepare_workers(docs.sparkSession)
    counts = mask_counts(docs, labels, part)
    places = [F.array(*[F.coalesce(F.sum(F.when(F.col("mask") == int(m), F.col(c))), F.lit(0)) for m in MASKS]).alias(c) for c in COUNTS]
    return counts.groupBy("part").agg(*places).mapInPandas(_expand, AUDIT_SCHEMA)

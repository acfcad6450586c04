"""Text probability by prediction from partial matches.

For every context of up to five bytes it is known how often each byte followed it in the
training texts. A text is coded byte by byte from its longest known context. If the next
byte never followed that context, an escape is coded and the next shorter context predicts,
with the bytes that the longer one already ruled out excluded. The counts do not change while
a text is scored, so the probability of a byte depends on the run of bytes that it ends. Every
task holds the most frequent runs; all others are joined with the stored contexts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.stored import stored
from shoplens.llm.text_units import prepare_workers, text_bytes, text_slices, word_hashes

# Longest context in bytes.
ORDER = 5
# Words and runs of bytes looked up in tables that every task holds; rarer ones are joined.
MAX_FREQUENT_WORDS = 500_000
MAX_FREQUENT_RUNS = 1_000_000
# Contexts shorter than this have at most 65,536 rows and are held by every task.
JOINED_ORDER = 2
# Row numbers of one task start at its partition number times this.
ROWS_PER_TASK = 1 << 33
# Without any context every byte is equally likely.
ANY_BYTE = float(np.log10(1 / 256))

# Never part of UTF-8; stands before a text and ends it.
END = 0xFF


def padded_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts with ``ORDER`` end marks before and one after each; where each begins; and its text at each byte.

    The mark that ends the last text is the last byte.
    """
    data, offsets = text_bytes(column)
    texts = np.arange(len(offsets) - 1)
    owner = np.repeat(texts, np.diff(offsets))
    out = np.full(len(data) + len(texts) * (ORDER + 1), END, np.uint8)
    out[np.arange(len(data)) + (owner + 1) * (ORDER + 1) - 1] = data
    starts = offsets[:-1] + texts * (ORDER + 1) + ORDER
    return out, starts, np.repeat(texts, np.diff(offsets) + ORDER + 1)


def predicted_runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of every text and its end: the run of ``ORDER`` + 1 bytes that it ends, and its text."""
    data, starts, owner = padded_bytes(column)
    n = len(data) - ORDER
    runs = np.zeros(n, np.uint64)
    for j in range(ORDER + 1):
        runs = runs << np.uint64(8) | data[j : j + n]
    # Runs that end in the padding before a text predict nothing.
    predicted = np.ones(n, bool)
    for back in range(1, ORDER + 1):
        predicted[(starts[1:] - back) - ORDER] = False
    return runs[predicted], owner[:n][predicted]


def training_counts(docs: DataFrame) -> DataFrame:
    """Counts over all texts: ``kind`` 0 for words (by hash) and 1 for runs of ``ORDER`` + 1 bytes."""
    prepare_workers(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words, _ = word_hashes(batch.column("text"))
            runs, _ = predicted_runs(batch.column("text"))
            for kind, values in ((0, words), (1, runs)):
                keys, counts = np.unique(values, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int8)), pa.array(keys.view(np.int64)), pa.array(counts)], names=["kind", "key", "n"])

    return docs.mapInArrow(count, "kind tinyint, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def least_count(counts: DataFrame, most: int) -> int:
    """Smallest count from which on at most ``most`` rows remain.

    Rows are tallied by count, rounded down to two significant bits beyond 64, so the tally stays short.
    """
    step = F.when(F.col("n") < 64, F.lit(1)).otherwise(F.pow(F.lit(2), F.floor(F.log2("n")) - 2)).cast("long")
    tally = counts.groupBy((F.floor(F.col("n") / step) * step).alias("low")).count().orderBy(F.desc("low")).collect()
    kept, least = 0, None
    for row in tally:
        kept += row["count"]
        if kept > most:
            break
        least = row["low"]
    return least if least is not None else (tally[0]["low"] + 1 if tally else 1)


def context_logs(runs: DataFrame) -> DataFrame:
    """Probabilities after every context, from counted runs (``key``, ``n``) of all training texts.

    Returns ``order`` (bytes in the context), ``escape``, ``key``, ``n`` and ``value``. Without ``escape``,
    ``key`` is a context and a byte that followed it ``n`` times, and ``value`` the log10 probability of that
    byte. With ``escape``, ``key`` is a context, and ``value`` is added to what the next shorter context
    gives to a byte that never followed this one.
    """
    masks = F.array(*(F.struct(F.lit(k).alias("order"), F.lit((1 << 8 * (k + 1)) - 1).alias("mask")) for k in range(ORDER + 1)))
    edges = runs.select("key", "n", F.explode(masks).alias("m")).groupBy("m.order", F.col("key").bitwiseAND(F.col("m.mask")).alias("key")).agg(F.sum("n").alias("n"))
    edges = edges.withColumn("context", F.shiftright("key", 8))
    siblings = Window.partitionBy("order", "context")
    edges = stored(edges.withColumn("kinds", F.count("*").over(siblings)).withColumn("weight", F.sum("n").over(siblings) + F.col("kinds")))

    # The same byte after the next shorter context. UTF-8 never uses all 256 bytes, so each context leaves some to escape to.
    shorter = edges.select((F.col("order") + 1).alias("order"), F.col("key").alias("suffix"), F.col("n").alias("below"), F.col("weight").alias("below_weight"))
    suffix = F.col("key").bitwiseAND(F.expr("shiftleft(1L, 8 * order) - 1"))
    followed = edges.withColumn("suffix", suffix).join(shorter, ["order", "suffix"], "left").groupBy("order", "context", "kinds", "weight")
    contexts = followed.agg(F.sum(F.coalesce("below", F.lit(1))).alias("below"), F.first(F.coalesce("below_weight", F.lit(256))).alias("below_weight"))
    escape = F.log10(F.col("kinds") / F.col("weight")) - F.log10((F.col("below_weight") - F.col("below")) / F.col("below_weight"))
    return edges.select("order", F.lit(False).alias("escape"), "key", "n", F.log10(F.col("n") / F.col("weight")).alias("value")).union(
        contexts.select("order", F.lit(True), "context", "weight", escape)
    )


def run_logs(runs: DataFrame, logs: DataFrame) -> DataFrame:
    """Log10 probability (``value``) of the last byte of each distinct run (``key``) after the bytes before it.

    ``logs`` comes from ``context_logs``. Without training texts the result is empty.
    """

    def found(orders: range, known: DataFrame) -> DataFrame:
        ends = [(k, F.col("key").bitwiseAND(F.lit((1 << 8 * (k + 1)) - 1))) for k in orders]
        steps = [F.struct(F.lit(k).alias("order"), F.lit(escape).alias("escape"), (F.shiftright(end, 8) if escape else end).alias("key")) for k, end in ends for escape in (False, True)]
        return runs.select(F.col("key").alias("run"), F.explode(F.array(*steps)).alias("step")).select("run", "step.*").join(known, ["order", "escape", "key"]).select("run", "order", "escape", "value")

    logs = logs.select("order", "escape", "key", "value")
    steps = found(range(JOINED_ORDER), F.broadcast(logs.where(F.col("order") < JOINED_ORDER))).union(found(range(JOINED_ORDER, ORDER + 1), logs.where(F.col("order") >= JOINED_ORDER)))
    step = F.struct("order", "value")
    by_run = steps.groupBy("run").agg(F.max(F.when(~F.col("escape"), step)).alias("byte"), F.collect_list(F.when(F.col("escape"), step)).alias("escapes"))
    passed = F.filter("escapes", lambda e: e["order"] > F.coalesce("byte.order", F.lit(-1)))
    return by_run.select(F.col("run").alias("key"), F.aggregate(passed, F.coalesce("byte.value", F.lit(ANY_BYTE)), lambda total, e: total + e["value"]).alias("value"))


def frequent_table(counts: DataFrame, least: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hash tables of the keys that occur at least ``least`` times (``key``, ``n``) and their ``value``.

    Keys that share a place are in the next table, the most frequent one excepted.
    """
    rows = counts.where(F.col("n") >= least).select("key", "n", "value").toArrow()
    by_count = np.argsort(-rows.column("n").to_numpy(), kind="stable")
    keys, values = rows.column("key").to_numpy().view(np.uint64)[by_count], rows.column("value").to_numpy()[by_count]
    tables = []
    while len(keys):
        size = 1 << (2 * len(keys) - 1).bit_length()
        places, first = np.unique(table_places(keys, len(tables), size), return_index=True)
        table = np.full(size, 2**64 - 1, np.uint64), np.zeros(size)
        table[0][places], table[1][places] = keys[first], values[first]
        tables.append(table)
        keys, values = np.delete(keys, first), np.delete(values, first)
    return tables


def table_places(keys: np.ndarray, table: int, size: int) -> np.ndarray:
    """Place of each key in the hash table of this number and size (a power of 2)."""
    return (keys * np.uint64(pow(0x9E3779B97F4A7C15, table + 1, 1 << 64)) >> np.uint64(65 - size.bit_length())).view(np.int64)


def looked_up(keys: np.ndarray, owner: np.ndarray, texts: int, tables: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """Per text: how many of its keys the tables have, the sum of their values, and the other keys with their counts."""
    n_found, total = np.zeros(texts, np.int64), np.zeros(texts)
    for number, (known, values) in enumerate(tables):
        at = table_places(keys, number, len(known))
        found = known[at] == keys
        n_found += np.bincount(owner[found], minlength=texts)
        total += np.bincount(owner[found], weights=values[at[found]], minlength=texts)
        keys, owner = keys[~found], owner[~found]
    by_text = np.lexsort((keys, owner))
    rare, rare_owner = keys[by_text], owner[by_text]
    new = np.ones(len(rare), bool)
    new[1:] = (rare[1:] != rare[:-1]) | (rare_owner[1:] != rare_owner[:-1])
    places = np.flatnonzero(new)
    offsets = np.searchsorted(rare_owner[places], np.arange(texts + 1)).astype(np.int32)
    pairs = pa.StructArray.from_arrays([pa.array(rare[places].view(np.int64)), pa.array(np.diff(np.append(places, len(rare))))], names=["key", "times"])
    return n_found, total, pa.ListArray.from_arrays(pa.array(offsets), pairs)


def score_documents(docs: DataFrame, training: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text with models learned from the texts of ``training``.

    Returns per row ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens that occur in
    training), ``train_tokens``, ``base_score`` (log10 probability by smoothed word frequencies) and
    ``score`` (log10 probability by prediction from partial matches). Null counts as an empty
    text. Equal rows get equal figures; other columns are ignored. Without training texts every byte and
    every token is equally likely.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    train = training.select(F.col(text_column).cast("string").alias("text"))
    counts = stored(training_counts(train))
    words = counts.where("kind = 0").select("key", "n")
    ends = train.count()
    totals = words.agg(F.count("*").alias("kinds"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    kinds, total = totals["kinds"] + (ends > 0), totals["n"] + ends
    logs = stored(context_logs(counts.where("kind = 1").select("key", "n")))
    runs = logs.where((F.col("order") == ORDER) & ~F.col("escape"))

    frequent_from = least_count(words, MAX_FREQUENT_WORDS)
    word_table = frequent_table(words.withColumn("value", F.log10(F.col("n") + 0.5)), frequent_from)
    tables = spark.sparkContext.broadcast((word_table, frequent_table(runs, least_count(runs, MAX_FREQUENT_RUNS))))
    end_value = float(np.log10(ends + 0.5))

    rare_type = T.ArrayType(T.StructType([T.StructField("key", T.LongType()), T.StructField("times", T.LongType())]))
    fields = (("n_tokens", T.LongType()), ("frequent", T.LongType()), ("logs", T.DoubleType()), ("rare", rare_type), ("run_logs", T.DoubleType()), ("rare_runs", rare_type))
    schema = T.StructType([T.StructField("row", T.LongType()), source.schema["doc_id"], *(T.StructField(c, t) for c, t in fields)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_words, frequent_runs = tables.value
        row = TaskContext.get().partitionId() * ROWS_PER_TASK
        for batch in text_slices(batches, "text"):
            hashes, first = word_hashes(batch.column("text"))
            n_found, value, rare = looked_up(hashes, np.repeat(np.arange(batch.num_rows), np.diff(first)), batch.num_rows, frequent_words)
            _, run_value, rare_runs = looked_up(*predicted_runs(batch.column("text")), batch.num_rows, frequent_runs)
            rows = pa.array(row + np.arange(batch.num_rows))
            row += batch.num_rows
            yield pa.RecordBatch.from_arrays([rows, batch.column("doc_id"), pa.array(np.diff(first) + 1), pa.array(n_found), pa.array(value), rare, pa.array(run_value), rare_runs], names=schema.names)

    scored = stored(source.mapInArrow(score, schema))
    rare = scored.select("row", F.explode("rare").alias("word")).select("row", "word.key", "word.times")
    known = rare.join(words.where(F.col("n") < frequent_from), "key").groupBy("row").agg(F.sum("times").alias("found"), F.sum(F.col("times") * F.log10(F.col("n") + 0.5)).alias("found_logs"))
    rare_runs = scored.select("row", F.explode("rare_runs").alias("run")).select("row", "run.key", "run.times")
    values = run_logs(stored(rare_runs.select("key").distinct()), logs)
    joined = rare_runs.join(values, "key", "left").groupBy("row").agg(F.sum(F.col("times") * F.coalesce("value", F.lit(ANY_BYTE))).alias("joined_logs"))
    unknown = F.col("n_tokens") - 1 - F.col("frequent") - F.coalesce("found", F.lit(0))
    base = F.col("logs") + F.coalesce("found_logs", F.lit(0.0)) + unknown * F.log10(F.lit(0.5)) + F.lit(end_value) - F.col("n_tokens") * F.log10(F.lit(total + 0.5 * (kinds + 1)))
    n_known = F.col("n_tokens") - unknown - F.lit(0 if ends else 1)
    score_value = F.col("run_logs") + F.coalesce("joined_logs", F.lit(0.0))
    return scored.join(known, "row", "left").join(joined, "row", "left").select(
        "doc_id", "n_tokens", n_known.alias("n_known"), F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), score_value.alias("score")
    )

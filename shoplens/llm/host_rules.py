"""Quality rules for whole hosts: a host whose documents mostly fail a rule is dropped.

Every document is measured and judged by a few rules. Failures are counted per host and rule.
A host with few documents says little about itself, so its failure rate is shrunk towards the
rate of all hosts by a beta prior, which is estimated from how much the hosts differ. A host that
still fails more than half the time is rejected, and so are its documents.

Only DataFrame functions are used. The texts are read once; only figures are shuffled.

Defined cases: a null or empty text has no words and fails the word rule. Documents without a
host are judged alone. Equal rows count as often as they occur. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.joins import broadcast_if_small
from shoplens.llm.stored import stored

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
OTHER_THAN_SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 3
MIN_WORDS = 50

# Share of failing documents, after shrinking, above which a host is rejected.
MAX_FAILURE_RATE = 0.5

FIGURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

# What a document fails; the first two also reject the document itself.
RULES = {
    "few_words": f"n_words < {MIN_WORDS}",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "symbols": "100 * n_symbols > 10 * n_words",
    "short_words": "word_chars < 2 * n_words",
}
DOCUMENT_RULES = ["few_words", "repeated_words"]


def host_of(address: Column) -> Column:
    """The host in a web address, in lower case; any other value as it is; null if nothing is left."""
    host = F.regexp_extract(F.lower(F.trim(address)), r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/@]*@)?([^/:?#]*)", 1)
    return F.when(host != "", host)


def _n(array: str | Column) -> Column:
    return F.size(array).cast("long")


def text_figures(docs: DataFrame, *keep: str | Column) -> DataFrame:
    """The columns ``keep`` and the ``FIGURES`` of every whole ``text``.

    ``n_repeat_words`` counts the words in windows of three words that occur twice or more. Windows
    are compared by 64-bit hashes, and only texts with an equal pair sort them.
    """
    text = F.coalesce("text", F.lit(""))
    read = docs.select(
        *keep,
        F.array_remove(F.split(text, SPACES), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        F.char_length(F.regexp_replace(text, SPACES, "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace(text, OTHER_THAN_SYMBOLS, "")).cast("long").alias("n_symbols"),
    )
    kept = [c for c in read.columns if c not in ("words", "lines")]

    def window_hash(i: Column) -> Column:
        return F.xxhash64(*[F.get("words", i + j) for j in range(WINDOW)])

    starts = F.sequence(F.lit(0), F.size("words") - WINDOW)
    windows = read.select(
        *kept,
        _n("words").alias("n_words"),
        _n("lines").alias("n_lines"),
        (_n("lines") - _n(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.when(F.size("words") >= WINDOW, F.transform(starts, window_hash)).alias("windows"),
    )
    kept = [c for c in windows.columns if c != "windows"]
    has_repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    placed = windows.select(*kept, F.when(has_repeats, ordered).alias("placed"))

    def is_repeated(window: Column, i: Column) -> Column:
        same = [F.coalesce(F.get("placed", i + j)["hash"] == window["hash"], F.lit(False)) for j in (-1, 1)]
        return same[0] | same[1]

    repeated = placed.select(*kept, F.sort_array(F.transform(F.filter("placed", is_repeated), lambda w: w["at"])).alias("repeated"))

    def add_words(so_far: Column, at: Column) -> Column:
        end = at + WINDOW
        return F.struct((so_far["words"] + end - F.greatest(at, so_far["end"])).alias("words"), end.alias("end"))

    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    covered = F.aggregate("repeated", start, add_words, lambda total: total["words"].cast("long"))
    return repeated.select(*kept, F.coalesce(covered, F.lit(0)).alias("n_repeat_words"))


def host_verdicts(judged: DataFrame) -> DataFrame:
    """Per host and rule: documents, failures, the shrunk rate and whether the host is rejected.

    ``judged`` has ``host`` and a boolean per rule. The prior has the mean of all documents; its
    strength comes from the variance between hosts that chance within them does not explain.
    """
    counted = judged.where("host IS NOT NULL").groupBy("host").agg(F.count(F.lit(1)).alias("documents"), *[F.count_if(rule).alias(rule) for rule in RULES])
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("failures")) for rule in RULES])
    hosts = stored(counted.select("host", "documents", F.inline(rules)))
    sums = hosts.groupBy("rule").agg(
        F.count(F.lit(1)).alias("hosts"),
        F.sum("documents").alias("n"),
        (F.sum("failures") / F.sum("documents")).alias("mean"),
        F.sum(F.col("failures") * F.col("failures") / F.col("documents")).alias("squares"),
        F.sum(F.col("documents").cast("double") * F.col("documents")).alias("n_squares"),
    )
    # Method of moments: the spread of the rates, less what sampling adds, against the most a mean allows.
    most = F.col("mean") * (1 - F.col("mean"))
    spread = F.col("squares") - F.col("n") * F.col("mean") * F.col("mean")
    between = (spread - (F.col("hosts") - 1) * most) / F.nullif(F.col("n") - F.col("n_squares") / F.col("n"), F.lit(0.0))
    strength = F.when(between > 0, F.greatest(most / between - 1, F.lit(0.0))).otherwise(F.col("n").cast("double"))
    prior = sums.select("rule", "mean", strength.alias("strength"))
    rate = (F.col("failures") + F.col("mean") * F.col("strength")) / (F.col("documents") + F.col("strength"))
    return hosts.join(F.broadcast(prior), "rule").select("host", "rule", "documents", "failures", rate.alias("rate"), (rate > MAX_FAILURE_RATE).alias("rejected"))


def judge_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """Every ``doc_id`` with its host, its figures, ``base_failed``, ``host_rejected`` and ``kept``.

    ``docs`` has ``doc_id``, ``text`` and the address or name of the host in the column ``host``.
    """
    figures = text_figures(docs, "doc_id", host_of(F.col(host)).alias("host"))
    judged = stored(figures.select("*", *[F.expr(fails).alias(rule) for rule, fails in RULES.items()]))
    rejected = host_verdicts(judged).where("rejected").select("host").distinct().withColumn("host_rejected", F.lit(True))
    joined = judged.join(broadcast_if_small(stored(rejected)), "host", "left").withColumn("host_rejected", F.coalesce("host_rejected", F.lit(False)))
    base_failed = F.greatest(*DOCUMENT_RULES)
    return joined.select("doc_id", "host", *FIGURES, base_failed.alias("base_failed"), "host_rejected", (~base_failed & ~F.col("host_rejected")).alias("kept"))

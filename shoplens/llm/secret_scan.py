"""Secrets in texts, by patterns and by character models of random strings.

Patterns find assigned passwords and tokens, access keys and long hexadecimal runs. Two
character Markov models, one of random strings and one of ordinary identifiers, judge every
other long string: where the log-likelihood ratio speaks clearly for a random one, the
string is reported too. All of it is Spark SQL expressions within one row, so a scan reads
each text once and shuffles nothing.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# A run below these lengths never counts, so the shortest length is part of the pattern.
ACCESS = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
CANDIDATE = "[A-Za-z0-9+/_=-]{16,}"
LEAST_ASSIGNED = 12

# Items of an array that are handled together, see _blocks.
BLOCK_ITEMS = 256

KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<start:int,end:int>>"

# Evidence for a random string: in total, and on average for each character pair.
LEAST_RATIO = 12.0
LEAST_MEAN_RATIO = 0.5

# Documents whose strings are used to fit the character models.
MAX_SAMPLE_DOCUMENTS = 2_000


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, also where ``use`` reads it for every item of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(items: Column) -> Column:
    """An array cut into arrays of ``BLOCK_ITEMS``; an empty one gives one empty block.

    Every step that adds to an array copies it, so long lists are built block by block.
    """
    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(items) - 1, F.lit(0)), F.lit(BLOCK_ITEMS)), lambda i: F.slice(items, i + 1, F.lit(BLOCK_ITEMS)))


def _before(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For every value of an array, all values before it combined, from 0."""

    def step(state: Column, value: Column) -> Column:
        return F.struct(combine(state["at"], value).alias("at"), F.array_append(state["before"], state["at"]).alias("before"))

    return F.aggregate(values, F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("before")), step, lambda state: state["before"])


def _spans(text: Column, pattern: str) -> Column:
    """Start and end of all matches in code points: what lies between matches and the matches add up to the text."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    lengths = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.char_length).alias("gap"), F.transform(matches, F.char_length).alias("match"))

    def length(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda total, item: total + item["gap"] + F.coalesce(item["match"], F.lit(0)))

    def step(state: Column, item: Column) -> Column:
        start = state["at"] + item["gap"]
        end = start + F.coalesce(item["match"], F.lit(0))
        return F.struct(end.alias("at"), F.when(item["match"].isNull(), state["spans"]).otherwise(F.array_append(state["spans"], F.struct(start.alias("start"), end.alias("end")))).alias("spans"))

    def block_spans(block: Column, start: Column) -> Column:
        return F.aggregate(block, F.struct(start.alias("at"), F.array().cast(SPANS).alias("spans")), step, lambda state: state["spans"])

    blocks = _once(lengths, _blocks)
    return _once(blocks, lambda b: F.flatten(F.zip_with(b, _before(F.transform(b, length), lambda at, n: at + n), block_spans)))


def _found(text: Column, pattern: str, spans: Column) -> Column:
    """The spans, worked out only for texts in which the pattern occurs."""
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPANS))


def pattern_spans(docs: DataFrame) -> DataFrame:
    """Add the columns ``assign``, ``access`` and ``hex`` with the spans that the patterns find in ``text``."""
    text = F.col("text")
    values = F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(1))
    long_enough = F.transform(F.filter(F.arrays_zip(_spans(text, ASSIGN).alias("span"), values.alias("value")), lambda m: F.char_length(m["value"]) >= LEAST_ASSIGNED), lambda m: m["span"])
    return docs.withColumns({
        "assign": _found(text, ASSIGN, long_enough),
        "access": _found(text, ACCESS, _spans(text, ACCESS)),
        "hex": _found(text, HEX, _spans(text, HEX)),
    })


def _pairs(value: Column) -> Column:
    """Code of every pair of neighbouring characters in an ASCII string."""
    codes = F.transform(F.split(value, ""), F.ascii)
    return F.zip_with(codes, F.slice(codes, F.lit(2), F.greatest(F.size(codes) - 1, F.lit(0))), lambda a, b: a * 128 + b)


def labelled_strings(docs: DataFrame) -> DataFrame:
    """Training strings from the documents themselves: ``value`` and ``random``.

    Values that the patterns find are random strings, and so are digests of the ids in
    hexadecimal and base 64. Plain words are ordinary, as written and in upper case.
    About ``MAX_SAMPLE_DOCUMENTS`` documents are used, chosen by a hash of their ids.
    """
    share = MAX_SAMPLE_DOCUMENTS / max(1, docs.count())
    chosen = docs.where(F.pmod(F.xxhash64("doc_id", F.lit("strings")), F.lit(1_000_000)) < min(1.0, share) * 1_000_000)
    text = F.col("text")
    values = F.flatten(F.array(F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(1)), F.regexp_extract_all(text, F.lit(ACCESS), F.lit(0)), F.regexp_extract_all(text, F.lit(HEX), F.lit(0))))
    digest = F.sha2(F.xxhash64("doc_id").cast("string"), 256)
    random = chosen.select(F.explode(F.concat(F.coalesce(values, F.array().cast("array<string>")), F.array(digest, F.base64(F.unhex(digest))))).alias("value"), F.lit(True).alias("random"))
    words = chosen.select(F.explode(F.regexp_extract_all(text, F.lit("(?<![A-Za-z0-9+/_=-])[A-Za-z_-]{6,}(?![A-Za-z0-9+/_=-])"), F.lit(0))).alias("value"))
    ordinary = words.select(F.explode(F.array("value", F.upper("value"))).alias("value"), F.lit(False).alias("random"))
    return random.union(ordinary)


def fit_character_models(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of random against ordinary for every pair of ASCII characters.

    ``samples`` has ``value`` and ``random``. Each model is a first-order Markov chain, smoothed
    by how often the second character occurs at all; an empty class gives an even chain. The result has 128 x 128 entries, whatever the size of the samples.
    """
    ascii_only = samples.where(F.col("value").rlike("^[\\x00-\\x7F]+$") & F.col("random").isNotNull())
    counted = ascii_only.select("random", F.explode(_pairs(F.col("value"))).alias("pair")).where("pair is not null").groupBy("random", "pair").count()
    counts = {(row["random"], row["pair"]): row["count"] for row in counted.collect()}
    printable = 95
    before = {(kind, a): sum(counts.get((kind, a * 128 + b), 0) for b in range(128)) for kind in (True, False) for a in range(128)}

    after = {(kind, b): sum(counts.get((kind, a * 128 + b), 0) for a in range(128)) for kind in (True, False) for b in range(128)}
    total = {kind: sum(before[kind, a] for a in range(128)) for kind in (True, False)}

    def chance(kind: bool, a: int, b: int) -> float:
        alone = (after[kind, b] + 0.5) / (total[kind] + 0.5 * printable)
        return math.log((counts.get((kind, a * 128 + b), 0) + 10 * alone) / (before[kind, a] + 10))

    return [chance(True, a, b) - chance(False, a, b) for a in range(128) for b in range(128)]


def with_random_spans(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """Add the column ``random``: long strings outside the pattern spans that the models take for random."""
    text = F.col("text")
    table = F.lit(ratios)
    strings = F.arrays_zip(_spans(text, CANDIDATE).alias("span"), F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("value"))

    def overlaps(one: Column, two: Column) -> Column:
        return (one["start"] < two["end"]) & (one["end"] > two["start"])

    def bounded(block: Column) -> Column:
        return F.struct(F.get(block, F.lit(0))["start"].alias("start"), F.array_max(F.transform(block, lambda k: k["end"])).alias("end"), block.alias("spans"))

    def is_random(item: Column) -> Column:
        ratio = F.aggregate(_pairs(item["value"]), F.lit(0.0), lambda total, pair: total + F.coalesce(F.get(table, pair), F.lit(0.0)))
        return (ratio >= LEAST_RATIO) & (ratio >= LEAST_MEAN_RATIO * F.char_length(item["value"]))

    def unknown(known: Column) -> Column:
        def is_new(item: Column) -> Column:
            return ~F.exists(known, lambda block: F.coalesce(overlaps(block, item["span"]), F.lit(False)) & F.exists(block["spans"], lambda k: overlaps(k, item["span"])))

        return F.transform(F.filter(strings, lambda item: is_random(item) & is_new(item)), lambda item: item["span"])

    known = _once(F.array_sort(F.concat("assign", "access", "hex")), _blocks)
    spans = _once(F.transform(known, bounded), unknown)
    return docs.withColumn("random", _found(text, CANDIDATE, spans))


def find_secrets(docs: DataFrame, ratios: list[float], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of secrets per row: ``doc_id``, ``text``, and one array of spans per kind.

    Spans are in code points, the end exclusive. A null text counts as empty and has no spans.
    Repeated rows are scanned each; other columns are ignored.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    return with_random_spans(pattern_spans(source), ratios)


def span_list(*kinds: str) -> Column:
    """All spans of the given kinds as ``kind:start:end``, by start and then kind, joined by commas."""

    def tagged(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(s["start"], F.lit(KINDS.index(kind)).alias("kind"), s["end"]))

    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(F.concat(*map(tagged, kinds))), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redacted_text(mark: str = "<secret>") -> Column:
    """The text of ``find_secrets`` with every span, overlapping ones merged, replaced by ``mark``."""
    text = F.col("text")

    def last_end(block: Column) -> Column:
        return F.coalesce(F.array_max(F.transform(block, lambda span: span["end"])), F.lit(0))

    def block_text(block: Column, start: Column) -> Column:
        """The text from ``start``, where the blocks before end, to the end of this block's last span."""

        def parts(own: Column) -> Column:
            def step(state: Column, span: Column) -> Column:
                fresh = span["start"] >= state["at"]
                between = F.substring(own, state["at"] - start + 1, span["start"] - state["at"])
                return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(fresh, F.concat(state["parts"], F.array(between, F.lit(mark)))).otherwise(state["parts"]).alias("parts"))

            return F.aggregate(block, F.struct(start.alias("at"), F.array().cast("array<string>").alias("parts")), step, lambda state: F.array_join(state["parts"], ""))

        return _once(F.substring(text, start + 1, F.greatest(last_end(block) - start, F.lit(0))), parts)

    def joined(blocks: Column) -> Column:
        ends = F.transform(blocks, last_end)
        rest = F.substring(text, F.array_max(ends) + 1, F.char_length(text))
        return F.concat(F.array_join(F.zip_with(blocks, _before(ends, F.greatest), block_text), ""), rest)

    return _once(_once(F.array_sort(F.concat(*KINDS)), _blocks), joined)


def scan_models(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> list[float]:
    """Character models fitted on strings of the documents themselves."""
    return fit_character_models(labelled_strings(docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))))


def redact_secrets(docs: DataFrame, ratios: list[float], text_column: str = "text", length_column: str = "n_chars") -> DataFrame:
    """The same rows and columns with every secret in the text replaced by a mark.

    Texts without a secret stay as they are, null included. A column of text lengths, if there
    is one, follows the new text.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_column).alias("text"))
    found = find_secrets(rows, ratios, id_column="row")
    clean = F.size(F.concat(*KINDS)) == 0
    text = F.when(clean, F.col("doc_id")[text_column]).otherwise(redacted_text())
    new = found.select("doc_id", clean.alias("clean"), text.alias("text"))
    changed = {text_column: F.col("text")}
    if length_column in docs.columns:
        changed[length_column] = F.when(F.col("clean"), F.col("doc_id")[length_column]).otherwise(F.char_length("text").cast(docs.schema[length_column].dataType))
    return new.select(*(changed.get(c, F.col("doc_id")[c]).alias(c) for c in docs.columns))

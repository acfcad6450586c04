"""Benchmark questions in training documents, also with other numbers, names and units.

Texts are turned into templates: numbers, units and names become typed placeholders, other
words lose case and punctuation. Windows of template words are matched by hash. In each window
that a document shares with a question, the values in the placeholders must fit: one
value of the question always stands for the same value of the document. All of it is Spark
SQL expressions. One hash a word and one a window find the documents that share any window with a
question; values are compared in those documents alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.joins import broadcast_if_small
from shoplens.llm.stored import stored

WINDOW_WORDS = 8
# Share of a question's windows that a document must have to count as a leak.
LEAST_SHARE = 0.3

# Units of measure and money that may follow a number.
UNITS = "kg|mg|g|km|cm|mm|m|mi|ft|in|lb|oz|ml|l|s|ms|min|h|hours?|minutes?|seconds?|days?|weeks?|months?|years?|miles?|meters?|metres?|feet|inches|pounds?|dollars?|euros?|cents?|percent|degrees?"

# Placeholders are written #number=42, #unit=kg and #name=Ada, so that the value can be cut off.
# A capital after a word that does not end a sentence starts a name. At the start of a sentence it may
# start any word, so a text that has the same word as a name elsewhere is read both ways.
NAME = (r"\p{Lu}(?<=[\p{L}\p{N},;]\x20\p{Lu})\p{Ll}+", " #name=$0 ")
# A number starts neither in a word nor in the middle of joined numbers.
NUMBERS = (
    (rf"(?<![\p{{L}}\p{{N}}=])(?<!\p{{N}}[.,:/])(\d++(?:[.,:/]\d++)*+)\x20?({UNITS})(?![\p{{L}}\p{{N}}])", " #number=$1 #unit=$2 "),
    (r"(?<![\p{L}\p{N}=])(?<!\p{N}[.,:/])(\d++(?:[.,:/]\d++)*+)(?![\p{L}\p{N}])", " #number=$1 "),
)
# Possessive repeats, here and above, keep the matcher from recursing on long runs.
BETWEEN_WORDS = r"[^\p{L}\p{N}#=.,:/]++|[.,:/](?!\p{N})"


def _marked(text: Column) -> Column:
    """The text with placeholders and their values."""
    named = F.regexp_replace(text, *NAME)
    numbered = named
    for pattern, replacement in NUMBERS:
        numbered = F.regexp_replace(numbered, pattern, replacement)
    return F.when(text.rlike("[0-9]"), numbered).otherwise(named)


def _template_words(text: Column) -> Column:
    """The text's words in lower case, placeholders with their values."""
    return F.array_remove(F.split(F.lower(_marked(text)), BETWEEN_WORDS), "")


def _with_first_names(text: Column, valued: Column) -> Column:
    """The template words ``valued`` with names at the start of sentences as placeholders too; null if there are none."""
    cased = F.array_remove(F.split(_marked(text), BETWEEN_WORDS), "")
    marked = F.filter(valued, lambda w: w.startswith("#name="))
    capitals = F.transform(F.filter(cased, lambda c: c.rlike(r"^\p{Lu}")), lambda c: F.concat(F.lit("#name="), F.lower(c)))

    # Going through an array of one, the names that also start a sentence are worked out once.
    def read(names: Column) -> Column:
        def word(w: Column, c: Column) -> Column:
            name = F.concat(F.lit("#name="), w)
            return F.when((c != w) & F.array_contains(names, name), name).otherwise(w)

        return F.when(F.size(names) > 0, F.zip_with(valued, cased, word))

    return F.when(F.exists(valued, lambda w: w.startswith("#name=")), F.transform(F.array(F.array_intersect(marked, capitals)), read)[0])


def _template_hashes(texts: DataFrame) -> DataFrame:
    """``id`` and ``words``: hashes of a text's template words, one row for each way to read its names."""
    plain = texts.select("id", "text", F.explode(F.array(_template_words(F.col("text")))).alias("plain")).where(F.size("plain") > 0)
    readings = plain.select("id", F.explode(F.array("plain", _with_first_names(F.col("text"), F.col("plain")))).alias("valued")).where("valued IS NOT NULL")
    template = F.transform("valued", lambda w: F.xxhash64(F.when(w.startswith("#"), F.substring_index(w, "=", 1)).otherwise(w)))
    return readings.select("id", template.alias("words"))


def _window_keys(width: int) -> Column:
    """One hash for every window of ``width`` hashes in the column ``words``."""
    starts = F.sequence(F.lit(0), F.size("words") - width)
    keys = F.transform(starts, lambda at: F.xxhash64(*[F.get("words", at + i) for i in range(width)]))
    return F.when(F.size("words") >= width, keys).otherwise(F.array().cast("array<long>"))


def possible_leaks(texts: DataFrame, questions: DataFrame, widths: list[int]) -> DataFrame:
    """Ids of the texts that share a window of template words with a question, whatever the values in its placeholders."""
    asked = _template_hashes(questions)
    own_width = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    keys = asked.select(F.explode(F.coalesce(*[F.when(own_width == w, _window_keys(w)) for w in widths])).alias("key")).distinct()
    windows = _template_hashes(texts).select("id", F.explode(F.concat(*[_window_keys(w) for w in widths])).alias("key"))
    return windows.join(broadcast_if_small(stored(keys)), "key", "left_semi").select("id").distinct()


def template_windows(texts: DataFrame, widths: list[int]) -> DataFrame:
    """One row per window of template words: ``id``, ``at``, ``width``, ``key`` and ``slots``.

    ``texts`` has ``id`` and ``text``. ``key`` is the window's hash. ``slots`` holds the
    placeholders with their values. Where placeholders are more than half of a window, their
    values belong to the key, as a row of mere placeholders says nothing.
    """
    # Going through explode, the words are worked out once and not again for every use below.
    plain = texts.select("id", "text", F.explode(F.array(_template_words(F.col("text")))).alias("plain")).where(F.size("plain") > 0)
    readings = F.array(F.struct(F.col("plain").alias("valued"), F.lit(None).cast("array<string>").alias("plain")), F.struct(_with_first_names(F.col("text"), F.col("plain")).alias("valued"), "plain"))
    valued = plain.select("id", F.explode(readings).alias("reading")).select("id", "reading.*").where("valued is not null")
    has_slots = F.exists("valued", lambda w: w.startswith("#"))
    template = F.transform("valued", lambda w: F.when(w.startswith("#"), F.substring_index(w, "=", 1)).otherwise(w))
    words = valued.withColumn("has_slots", has_slots).withColumn("template", F.when(F.col("has_slots"), template).otherwise(F.col("valued")))

    def windows(width: int) -> Column:
        def window(at: Column) -> Column:
            slots = F.when(F.col("has_slots"), F.filter(F.slice("valued", at, F.lit(width)), lambda w: w.startswith("#"))).otherwise(F.array().cast("array<string>"))
            exact = F.col("has_slots") & (F.size(slots) * 2 > width)
            key = F.when(exact, F.xxhash64(F.slice("valued", at, F.lit(width)))).otherwise(F.xxhash64(F.slice("template", at, F.lit(width))))
            return F.struct(at.alias("at"), F.lit(width).alias("width"), key.alias("key"), slots.alias("slots"))

        starts = F.sequence(F.lit(1), F.size("template") - (width - 1))
        # The second reading adds only the windows that it changes.
        changed = F.filter(starts, lambda at: F.slice("valued", at, F.lit(width)) != F.slice("plain", at, F.lit(width)))
        return F.when(F.size("template") >= width, F.transform(F.when(F.col("plain").isNull(), starts).otherwise(changed), window))

    found = [words.select("id", F.explode(windows(width)).alias("w")) for width in widths]
    rows = found[0]
    for more in found[1:]:
        rows = rows.union(more)
    return rows.select("id", "w.*")


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """Pairs of documents and benchmark questions where the document holds the question.

    Returns ``doc_id``, ``item_id``, ``share`` (of the question's windows found in the
    document) and ``changed_slots`` (placeholders with another value than in the question).
    A question with fewer than ``WINDOW_WORDS`` words must occur whole. Null and empty texts
    match nothing, nor do documents without an id; repeated rows count once; other columns are ignored.
    """
    questions = benchmark.select(F.col(item_column).alias("id"), F.col(text_column).cast("string").alias("text")).where("text is not null").distinct()
    sizes = questions.select("id", F.size(_template_words(F.col("text"))).alias("n")).where("n > 0")
    widths = sorted(r["width"] for r in sizes.select(F.least("n", F.lit(WINDOW_WORDS)).alias("width")).distinct().collect()) or [WINDOW_WORDS]
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    texts = texts.join(broadcast_if_small(stored(possible_leaks(texts, questions, widths))), "id", "left_semi")
    item_windows = template_windows(questions, widths)
    # A long question is looked up by full windows only.
    item_windows = item_windows.join(broadcast_if_small(sizes), "id").where(F.col("width") == F.least("n", F.lit(WINDOW_WORDS)))
    keys = item_windows.select("key", "width", F.col("id").alias("item_id"), F.col("at").alias("item_at"), F.col("slots").alias("item_slots"), (F.col("n") - F.col("width") + 1).alias("n_windows"))
    hits = template_windows(texts, widths).join(broadcast_if_small(keys), ["key", "width"])

    pairs = F.transform(F.arrays_zip(F.col("item_slots").alias("item"), F.col("slots").alias("doc")), lambda p: F.struct(p["item"].alias("item"), p["doc"].alias("doc")))
    fitting = hits.withColumn("pairs", pairs).where(F.size(F.array_distinct("pairs")) == F.size(F.array_distinct("item_slots")))
    places = fitting.groupBy(F.col("id").alias("doc_id"), "item_id", (F.col("at") - F.col("item_at")).alias("place")).agg(
        F.collect_set("item_at").alias("found"), F.first("n_windows").alias("n_windows"), F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("slots")
    )
    changed = F.size(F.filter("slots", lambda s: s["item"] != s["doc"]))
    leaks = places.groupBy("doc_id", "item_id").agg(
        (F.size(F.array_distinct(F.flatten(F.collect_list("found")))) / F.first("n_windows")).alias("share"), F.min(changed).alias("changed_slots")
    )
    return leaks.where(F.col("share") >= LEAST_SHARE)

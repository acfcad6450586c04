"""Languages of a text as a mixture, by expectation-maximisation.

Every language has a table of letter-run frequencies. The likelihood of a word in each
language comes from its runs. The share of each language in a text is then the mixture under
which all its words are most likely. A text gets as many languages as its likelihood
justifies: each further language must gain more than the penalty of one more parameter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.text_units import byte_runs, prepare_workers, spaced_letters, text_slices

RUN_BYTES = 3
TABLE_BITS = 16
# Steps with all languages, and again with the languages that a text may keep.
STEPS = 8
REFINING_STEPS = 3
UNKNOWN = "und"


@dataclass
class LanguageModels:
    """Log-likelihood of every letter run in each language."""

    languages: list[str]
    logs: np.ndarray


def letter_runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table places of all runs that hold a letter, the word that each run starts in, and each word's text."""
    data, offsets = spaced_letters(column)
    runs, text = byte_runs(data, offsets, RUN_BYTES)
    last = runs >> np.uint64(8 * (RUN_BYTES - 2)) & np.uint64(0xFFFF)
    letters = last != np.uint64(0x2020)
    begins = (runs & np.uint64(0xFF)) == np.uint64(0x20)
    word = np.cumsum(begins & letters)
    runs, text, word = runs[letters], text[letters], word[letters]
    place = (runs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)
    new = np.ones(len(word), bool)
    new[1:] = (word[1:] != word[:-1]) | (text[1:] != text[:-1])
    return place.astype(np.int64), np.flatnonzero(new), text[new]


def fit_languages(docs: DataFrame, language_column: str = "lang", text_column: str = "text") -> LanguageModels:
    """Count the letter runs of all texts with a known language.

    Rows without language or text teach nothing. The result has one table of 65,536 entries per
    language.
    """
    prepare_workers(docs.sparkSession)
    known = docs.select(F.col(language_column).cast("string").alias("lang"), F.col(text_column).cast("string").alias("text")).where("lang is not null and text is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}
        for batch in text_slices(batches, "text"):
            for lang in batch.column("lang").unique().to_pylist():
                mine = batch.filter(pa.array([x == lang for x in batch.column("lang").to_pylist()]))
                places, _, _ = letter_runs(mine.column("text"))
                held[lang] = held.get(lang, 0) + np.bincount(places, minlength=1 << TABLE_BITS)
        for lang, counts in held.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(used), pa.string()), "place": pa.array(used), "n": pa.array(counts[used])})

    rows = known.mapInArrow(count, "lang string, place long, n long").groupBy("lang", "place").agg(F.sum("n").alias("n")).toArrow()
    names = rows.column("lang").to_numpy(zero_copy_only=False).astype(str) if rows.num_rows else np.zeros(0, str)
    languages, index = np.unique(names, return_inverse=True)
    counts = np.full((1 << TABLE_BITS, len(languages)), 0.1)
    np.add.at(counts, (rows.column("place").to_numpy(), index), rows.column("n").to_numpy())
    return LanguageModels(languages.tolist(), np.log(counts / counts.sum(0)).astype(np.float32))


def _maximise(chances: np.ndarray, first: np.ndarray, owner: np.ndarray, shares: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Language shares of each text after the steps, and the log-likelihood gained over ``chances``' own scale."""
    words = np.diff(np.append(first, len(chances)))[:, None]
    for _ in range(steps):
        joint = chances * shares[owner]
        joint /= joint.sum(1, keepdims=True)
        shares = np.add.reduceat(joint, first) / words
    return shares, np.add.reduceat(np.log((chances * shares[owner]).sum(1)), first)


def mixtures(column: pa.Array, models: LanguageModels) -> np.ndarray:
    """Share of every language in each text; all zero for a text without letters."""
    out = np.zeros((len(column), len(models.languages)))
    places, first_run, text = letter_runs(column)
    if not len(places) or not models.languages:
        return out
    logs = np.add.reduceat(models.logs[places], first_run)
    # Relative to the best language, and never so low that one odd word decides a whole text.
    chances = np.exp(np.maximum(logs - logs.max(1, keepdims=True), -12)).astype(np.float64)
    first = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    texts = text[first]
    owner = np.repeat(np.arange(len(texts)), np.diff(np.append(first, len(text))))
    n_words = np.diff(np.append(first, len(text)))

    shares, _ = _maximise(chances, first, owner, np.full((len(texts), len(models.languages)), 1 / len(models.languages)), STEPS)
    ranks = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1)
    best, best_value, growing = None, None, np.full(len(texts), True)
    for size in range(1, len(models.languages) + 1):
        start = np.where(ranks < size, np.maximum(shares, 1e-6), 0)
        fitted, likelihood = _maximise(chances, first, owner, start / start.sum(1, keepdims=True), REFINING_STEPS if size > 1 else 0)
        value = likelihood - 0.5 * (size - 1) * np.log(np.maximum(n_words, 2))
        if best is None:
            best, best_value = fitted, value
            continue
        # Each text stops by itself at the first language that does not pay, whatever its neighbours do.
        growing &= value > best_value
        best, best_value = np.where(growing[:, None], fitted, best), np.where(growing, value, best_value)
        if not growing.any():
            break
    out[texts] = best
    return out


def detect_languages(docs: DataFrame, models: LanguageModels, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Languages of every row: ``doc_id``, ``lang_pred``, ``score`` and ``mixture``.

    ``mixture`` maps the languages found in the text to their shares; ``lang_pred`` is the one with
    the largest share, ``score``. A null text, one without letters, and any text when nothing
    was learned give ``und``, 0 and an empty mixture. Repeated rows are judged each; other columns are
    ignored.
    """
    prepare_workers(docs.sparkSession)
    text = F.col(text_column).cast("string")
    source = docs.select(F.col(id_column).alias("doc_id"), F.when(text.rlike(r"\p{L}"), text).alias("text"))
    schema = T.StructType([source.schema["doc_id"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("mixture", T.MapType(T.StringType(), T.DoubleType()))])
    names = np.array([*models.languages, UNKNOWN])

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            shares = np.column_stack([mixtures(batch.column("text"), models), np.full(batch.num_rows, 1e-9)])
            top = shares.argmax(1)
            score = np.where(top < len(models.languages), np.minimum(shares.max(1), 1.0), 0.0)
            found = shares[:, :-1] > 1e-3
            keys = pa.array(names[:-1][np.nonzero(found)[1]].tolist(), pa.string())
            offsets = pa.array(np.concatenate(([0], np.cumsum(found.sum(1)))).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[top].tolist(), pa.string()), pa.array(score), pa.MapArray.from_arrays(offsets, keys, pa.array(shares[:, :-1][found]))], names=schema.names)

    return source.mapInArrow(detect, schema)

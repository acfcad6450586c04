"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Features are the short byte runs of a text's lower-case letters and the beginnings of its
words, so that inflected and joined forms of a word count as well. NumPy classifiers minimise
the non-negative positive-unlabelled risk: unlabelled text stands for clean text once the
toxic share of the population (the class prior) has been taken out of its loss, and that
corrected loss is kept from falling below zero, which is where such a classifier would start
to memorise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.stored import stored
from shoplens.llm.text_units import byte_runs, prepare_workers, spaced_letters, text_slices

FEATURE_BITS = 18
RUN_BYTES = 5
# Longer runs count only from the space before a word.
START_BYTES = (7, 8)
# Text whose runs are held at once; they take about 100 bytes per text byte.
PIECE_BYTES = 1 << 18

# Bounds of the training sample, which is chosen by a hash of the ids.
MAX_POSITIVE = 10_000
MAX_UNLABELLED = 20_000
# Runs that tell toxic from other text best; only these get a weight.
MAX_FEATURES = 512
CLASSIFIERS = 3


@dataclass
class ToxicityModel:
    """Weights of the chosen runs, one column per classifier."""

    features: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, present: np.ndarray) -> np.ndarray:
        """Mean probability over the classifiers; ``present`` tells which features each text has."""
        return (1 / (1 + np.exp(-np.clip(present @ self.weights + self.bias, -40, 40)))).mean(1)


def feature_runs(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature number of every byte run, and the index of the text that it belongs to, piece by piece.

    Pieces hold the runs that begin in ``PIECE_BYTES`` bytes, so a long text takes no more memory than a short one.
    """
    data, offsets = spaced_letters(column)
    for start in range(0, len(data), PIECE_BYTES):
        stop = start + PIECE_BYTES
        first, last = np.searchsorted(offsets, start, "right") - 1, np.searchsorted(offsets, stop)
        # Runs may end behind the piece, and their text may go on further still.
        ends = np.clip(offsets[first : last + 1], start, stop + max(RUN_BYTES, *START_BYTES)) - start
        if len(ends) < 2:
            continue
        runs, texts = zip(*(byte_runs(data[start : stop + width - 1], ends, width, at_word_start=width != RUN_BYTES) for width in (RUN_BYTES, *START_BYTES)))
        hashed = np.concatenate(runs) * np.uint64(0x9E3779B97F4A7C15)
        yield (hashed >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(texts) + first


def text_features(column: pa.Array) -> Iterator[np.ndarray]:
    """Every feature of every text once, as ``(text << FEATURE_BITS) + feature``."""
    unfinished = np.zeros(0, np.int64)
    for runs, text in feature_runs(column):
        found = np.sort(np.concatenate([unfinished, (text << FEATURE_BITS) + runs]))
        found = found[np.diff(found, prepend=-1) > 0]
        # The last text may go on in the next piece.
        finished = np.searchsorted(found, found[-1] >> FEATURE_BITS << FEATURE_BITS) if len(found) else 0
        yield found[:finished]
        unfinished = found[finished:]
    yield unfinished


def present_features(column: pa.Array, features: np.ndarray) -> np.ndarray:
    """Per text and chosen feature, 1 if the text has it."""
    place = np.full(1 << FEATURE_BITS, -1, np.int32)
    place[features] = np.arange(len(features))
    present = np.zeros((len(column), len(features)), np.float32)
    for runs, text in feature_runs(column):
        at = place[runs]
        present[text[at >= 0], at[at >= 0]] = 1
    return present


def nonnegative_pu_fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 200, rate: float = 0.1, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Linear weights and bias that minimise the non-negative positive-unlabelled logistic risk.

    The risk is ``prior * loss(positive, 1) + max(0, loss(unlabelled, 0) - prior * loss(positive, 0))``.
    While the second part is negative, steps go up its slope instead.
    """
    weights = np.zeros(positive.shape[1] + 1)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)

    def slope(rows: np.ndarray, errors: np.ndarray) -> np.ndarray:
        return np.append(errors.astype(np.float32) @ rows, errors.sum()) / len(rows)

    for step in range(1, steps + 1):
        p_score, u_score = (rows @ weights[:-1].astype(np.float32) + weights[-1] for rows in (positive, unlabelled))
        p_chance, u_chance = 1 / (1 + np.exp(-p_score)), 1 / (1 + np.exp(-u_score))
        clean = np.logaddexp(0, u_score).mean() - prior * np.logaddexp(0, p_score).mean()
        clean_slope = slope(unlabelled, u_chance) - prior * slope(positive, p_chance)
        change = prior * slope(positive, p_chance - 1) + clean_slope if clean >= 0 else -clean_slope
        change[:-1] += decay * weights[:-1]
        mean = 0.9 * mean + 0.1 * change
        square = 0.99 * square + 0.01 * change**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, prior: float | None = None, id_column: str = "doc_id", text_column: str = "text") -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic``) and the texts of ``docs``.

    Rows with ``toxic`` 1 are the confirmed examples; all documents together are the unlabelled
    text. ``prior`` is the toxic share among documents; by default it is taken from the labels.
    At most ``MAX_POSITIVE`` and ``MAX_UNLABELLED`` texts are used. Without toxic examples or
    texts the model gives every text the prior, or 0 when there are no labels.
    """
    prepare_workers(docs.sparkSession)
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    known = labels.where("toxic is not null").select(F.col(id_column).alias("doc_id"), "toxic")
    counts = known.agg(F.count("*").alias("n"), F.coalesce(F.sum((F.col("toxic") == 1).cast("long")), F.lit(0)).alias("toxic")).first()
    total = source.count()
    if prior is None:
        prior = counts["toxic"] / max(1, counts["n"])
    nothing = ToxicityModel(np.zeros(0, np.int64), np.zeros((0, 1)), np.array([np.log(max(prior, 1e-9) / max(1 - prior, 1e-9))]))
    if not counts["toxic"] or not total:
        return nothing

    def share(most: int, of: int) -> F.Column:
        return F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < min(1.0, most / of) * 1_000_000

    confirmed = F.broadcast(known.where("toxic = 1").where(share(MAX_POSITIVE, counts["toxic"])).select("doc_id").distinct())
    sample = source.join(confirmed, "doc_id").select("text", F.lit(True).alias("positive"))
    sample = stored(sample.union(source.where(share(MAX_UNLABELLED, total)).select("text", F.lit(False))).repartition(16))

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = 1 << FEATURE_BITS
        held = {True: np.zeros(size, np.int32), False: np.zeros(size, np.int32)}
        for batch in text_slices(batches, "text"):
            positive = batch.column("positive").to_numpy(zero_copy_only=False)
            for once in text_features(batch.column("text")):
                for kind, count in held.items():
                    count += np.bincount(once[positive[once // size] == kind] % size, minlength=size).astype(np.int32)
        yield pa.RecordBatch.from_pydict({"positive": pa.array([True, False]), "counts": pa.array([held[True].tobytes(), held[False].tobytes()], pa.binary())})

    # 16 tasks send 2 MB each, whatever the size of the corpus.
    found = {True: np.zeros(1 << FEATURE_BITS), False: np.zeros(1 << FEATURE_BITS)}
    for row in sample.repartition(16).mapInArrow(count_features, "positive boolean, counts binary").collect():
        found[row["positive"]] += np.frombuffer(row["counts"], np.int32)
    sizes = {row["positive"]: row["count"] for row in sample.groupBy("positive").count().collect()}
    if not sizes.get(True) or not sizes.get(False):
        return nothing
    # A cautious estimate of each run's share among toxic texts keeps chance finds out.
    in_toxic = np.maximum(found[True] - 2 * np.sqrt(found[True]), 1e-9) / sizes[True]
    in_all = (found[False] + 1) / (sizes[False] + 2)
    features = np.sort(np.argsort(-in_toxic * np.log(in_toxic / in_all), kind="stable")[:MAX_FEATURES])

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            packed = np.packbits(present_features(batch.column("text"), features).astype(bool), axis=1)
            yield pa.RecordBatch.from_pydict({"positive": batch.column("positive"), "present": pa.array([p.tobytes() for p in packed], pa.binary())})

    rows = sample.mapInArrow(presence, "positive boolean, present binary").toArrow()
    # Sorted by all features, so that the classifiers get the same rows in every run.
    rows = rows.take(pa.array(np.argsort(np.array(rows.column("present").to_pylist(), object), kind="stable")))
    present = np.unpackbits(np.frombuffer(b"".join(rows.column("present").to_pylist()), np.uint8).reshape(rows.num_rows, -1), axis=1)[:, : len(features)].astype(np.float32)
    positive = rows.column("positive").to_numpy()
    fits = []
    for part in range(CLASSIFIERS):
        # Each classifier leaves out another part of the unlabelled texts.
        others = present[~positive]
        used = others[np.arange(len(others)) % CLASSIFIERS != part] if len(others) >= 2 * CLASSIFIERS else others
        fits.append(nonnegative_pu_fit(present[positive], used, prior))
    return ToxicityModel(features, np.stack([w for w, _ in fits], 1), np.array([b for _, b in fits]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more likely toxic) of every row.

    A null or empty text has no features and gets the model's base rate. Whole texts are read;
    repeated rows are scored each; other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            scores = model.scores(present_features(batch.column("text"), model.features))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores.astype(np.float64))], names=["doc_id", "score"])

    return source.mapInArrow(score, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    prepare_workers(docs.sparkSession)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_column):
            yield batch.filter(pa.array(model.scores(present_features(batch.column(text_column), model.features)) < threshold))

    return docs.mapInArrow(clean, docs.schema)

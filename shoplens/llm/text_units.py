"""Words, shingles and byte views of Arrow text columns, computed with NumPy.

The functions work on the UTF-8 buffers that Arrow already holds, so a batch of documents
is split and hashed without creating a Python string per word.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Text handled at once inside a task; working arrays take about 40 bytes per text byte.
SLICE_BYTES = 2 << 20

PACKAGE_ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

_rng = np.random.default_rng(20_240_607)
_POWER = np.uint64(0x9E3779B97F4A7C15)
_POWER_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHINGLE_FACTORS = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# Lower-cases A-Z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_FOLDED_VALUES = _BYTE_VALUES[LOWER]

# Space and the control characters tab to carriage return separate words.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Lower-case letters and all bytes of other scripts stay; digits, signs and white space become spaces.
LETTERS = LOWER.copy()
LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 0x20

_powers: dict[str, np.ndarray] = {}


def prepare_workers(spark: SparkSession) -> None:
    """Keep Arrow batches of long texts small, and let Python workers import this package.

    Workers look for the package under the same path as this process, after any path that
    the cluster sets itself.
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", PACKAGE_ROOT)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(16 << 20))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text starts (one more than texts).

    A null text counts as empty.
    """
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def text_slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """64-bit hash of each byte span; with ``fold``, A-Z and a-z count as equal."""
    if len(_powers.get("up", ())) < len(data) + 1:
        size = 1 << len(data).bit_length()
        for name, factor in (("up", _POWER), ("down", _POWER_INVERSE)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED_VALUES if fold else _BYTE_VALUES)[data] * _powers["up"][: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers["down"][starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each text's first word (one more than texts)."""
    inside = ~IS_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    bounds = offsets[1:-1]
    bounds = bounds[(bounds > 0) & (bounds < len(data))]
    first[bounds] = inside[bounds]
    last[bounds - 1] = inside[bounds - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with A-Z in lower case, and the index of each text's first word."""
    data, offsets = text_bytes(column)
    starts, ends, first_word = word_spans(data, offsets)
    return span_hashes(data, starts, ends), first_word


def shingle_sets(column: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words gives its whole word sequence as one shingle; a text without
    words gives an empty set.
    """
    words, first_word = word_hashes(column)
    n = max(0, len(words) - width + 1)
    runs = np.zeros(n, np.uint64)
    for j in range(width):
        runs += words[j : j + n] * _SHINGLE_FACTORS[j]
    runs = mix(runs)
    for start, stop in zip(first_word[:-1].tolist(), first_word[1:].tolist()):
        if stop - start >= width:
            yield np.unique(runs[start : stop - width + 1])
        elif stop > start:
            short = (words[start:stop] * _SHINGLE_FACTORS[: stop - start]).sum(dtype=np.uint64)
            yield mix(np.array([short + np.uint64(stop - start)], np.uint64))
        else:
            yield np.zeros(0, np.uint64)


def spaced_letters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all texts with a space before each text and after the last.

    The offsets point at the spaces. Accented Latin letters are put in lower case too.
    """
    data, offsets = text_bytes(column)
    letters = LETTERS[data]
    if len(data) > 1:
        upper = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] < 0x9F) & (data[1:] != 0x97)) + 1
        letters[upper] += 0x20
    return np.insert(letters, offsets, 0x20), offsets + np.arange(len(offsets))


def byte_runs(data: np.ndarray, offsets: np.ndarray, width: int, at_word_start: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``width`` (up to 8) bytes as one number, and the text it belongs to.

    ``data`` and ``offsets`` come from ``spaced_letters``; a run may include the space on either
    side of its text but no other text. With ``at_word_start``, only runs that begin with the
    space before a word count.
    """
    n = max(0, len(data) - width + 1)
    at = np.arange(n)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    used = at + width - 1 <= offsets[1:][text]
    if at_word_start:
        used &= (data[:n] == 0x20) & (data[1 : n + 1] != 0x20)
    at = at[used]
    runs = np.zeros(len(at), np.uint64)
    for j in range(width):
        runs |= data[at + j].astype(np.uint64) << np.uint64(8 * j)
    return runs, text[used]

"""Training sequences of power-of-two length that never mix two documents.

A document's token ids are cut into pieces whose lengths are the powers of two that add up
to the document's length, with the longest allowed length repeated as often as it fits.
Every piece is a sequence of its own, so no sequence crosses documents and none needs
padding; sequences of one length form a bucket from which a trainer draws its batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.text_units import prepare_workers, text_slices
from shoplens.llm.tokens import encoder, with_end_ids

# Text encoded at once; smaller than elsewhere, as encoder, ids and text share the memory of a task.
SLICE_BYTES = 1 << 19

# Sequence numbers of one task start at its partition number times this.
SEQUENCES_PER_TASK = 1 << 36


@lru_cache(maxsize=1 << 16)
def binary_lengths(tokens: int, longest: int) -> tuple[int, ...]:
    """Powers of two up to ``longest`` that add up to ``tokens``, in descending order."""
    rest = tokens % longest
    return (longest,) * (tokens // longest) + tuple(1 << b for b in range(longest.bit_length() - 1, -1, -1) if rest >> b & 1)


def pack_documents(docs: DataFrame, vocabulary: str, longest: int = 2048, end_id: int = 1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut every document into single-document sequences of power-of-two length.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (0, as a sequence holds one
    piece) and ``ids`` (little-endian unsigned 32-bit). Each document ends with ``end_id``,
    so a null or empty text gives one sequence of length 1. Repeated rows are packed each
    on their own; other columns are ignored; an empty table gives an empty result.
    ``longest`` must be a power of two.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    prepare_workers(docs.sparkSession)
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    long = T.LongType()
    schema = T.StructType([source.schema["doc_id"], *(T.StructField(n, long) for n in ("start", "length", "doc_tokens", "sequence_id", "offset")), T.StructField("ids", T.BinaryType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        number = TaskContext.get().partitionId() * SEQUENCES_PER_TASK
        for batch in text_slices(batches, "text", SLICE_BYTES):
            ids, first = with_end_ids(*encode(batch.column("text")), end_id)
            tokens = np.diff(first)
            pieces = [binary_lengths(n, longest) for n in tokens.tolist()]
            counts = np.fromiter(map(len, pieces), np.int64, len(pieces))
            lengths = np.fromiter((p for piece in pieces for p in piece), np.int64, int(counts.sum()))
            ends = np.concatenate(([0], np.cumsum(lengths)))
            owner = np.repeat(np.arange(len(pieces)), counts)
            columns = [
                batch.column("doc_id").take(pa.array(owner)),
                pa.array(ends[:-1] - first[owner]),
                pa.array(lengths),
                pa.array(tokens[owner]),
                pa.array(number + np.arange(len(lengths))),
                pa.array(np.zeros(len(lengths), np.int64)),
                pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]),
            ]
            number += len(lengths)
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return source.mapInArrow(pack, schema)


def write_length_buckets(sequences: DataFrame, path: str) -> None:
    """Store sequences in one folder per length, from which batches of equal length are read."""
    sequences.write.mode("errorifexists").partitionBy("length").parquet(path)

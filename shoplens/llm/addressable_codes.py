"""A compact store of token ids in which any token can be read without decoding a block.

Each id is split into 8-bit chunks. Level 1 holds the lowest chunk of every id and a bitmap
that tells which ids go on; level 2 holds the next chunk of those, and so on. A rank
directory counts the set bits before every 512th, so the place of an id in the next level
is one addition and at most 512 bits away.

A store is a Parquet data set of segments. A segment row holds whole documents in ascending
document order, their ids as such codes, and its place in the store.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.text_units import prepare_workers, text_slices
from shoplens.llm.tokens import encoder, with_end_ids

RANK_BITS = 512
_WORDS = RANK_BITS // 64


def encode_ids(ids: np.ndarray) -> bytes:
    """Codes of unsigned 32-bit ids: per level the number of ids, the chunks, the bitmap and its ranks."""
    levels = []
    rest = ids.astype(np.uint32)
    while len(rest):
        more = rest > 0xFF
        blocks = -(-len(rest) // RANK_BITS)
        bits = np.zeros(blocks * RANK_BITS // 8, np.uint8)
        packed = np.packbits(more, bitorder="little")
        bits[: len(packed)] = packed
        ones = np.bitwise_count(bits.view("<u8")).reshape(blocks, _WORDS).sum(1)
        ranks = np.cumsum(ones) - ones
        levels.append(struct.pack("<Q", len(rest)) + (rest & 0xFF).astype(np.uint8).tobytes() + bits.tobytes() + ranks.astype("<u4").tobytes())
        rest = rest[more] >> np.uint32(8)
    return struct.pack("<I", len(levels)) + b"".join(levels)


class DirectCodes:
    """Random access to the ids in one block of codes."""

    def __init__(self, codes: bytes) -> None:
        (count,) = struct.unpack_from("<I", codes)
        self.levels, at = [], 4
        for _ in range(count):
            (n,) = struct.unpack_from("<Q", codes, at)
            blocks = -(-n // RANK_BITS)
            chunks = np.frombuffer(codes, np.uint8, n, at + 8)
            bits = np.frombuffer(codes, np.uint8, blocks * RANK_BITS // 8, at + 8 + n)
            at += 8 + n + len(bits)
            self.levels.append((chunks, bits, np.frombuffer(codes, "<u4", blocks, at)))
            at += 4 * blocks

    def __len__(self) -> int:
        return len(self.levels[0][0]) if self.levels else 0

    @staticmethod
    def _rank(bits: np.ndarray, ranks: np.ndarray, i: int) -> int:
        """Set bits before position ``i``."""
        block = i // RANK_BITS
        if block == len(ranks):
            block -= 1
        first = block * RANK_BITS // 8
        whole = int(np.bitwise_count(bits[first : i // 8]).sum())
        rest = int(bits[i // 8] & ((1 << i % 8) - 1)).bit_count() if i % 8 else 0
        return int(ranks[block]) + whole + rest

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for shift, (chunks, bits, ranks) in enumerate(self.levels):
            value |= int(chunks[i]) << 8 * shift
            if not bits[i // 8] >> i % 8 & 1:
                break
            i = self._rank(bits, ranks, i)
        return value

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``, reading nothing outside them."""
        out = np.zeros(stop - start, np.uint32)
        places = np.arange(stop - start)
        for shift, (chunks, bits, ranks) in enumerate(self.levels):
            if stop <= start:
                break
            out[places] |= chunks[start:stop].astype(np.uint32) << np.uint32(8 * shift)
            more = np.unpackbits(bits[start // 8 : -(-stop // 8)], bitorder="little")[start % 8 :][: stop - start].astype(bool)
            start = self._rank(bits, ranks, start)
            places = places[more]
            stop = start + len(places)
        return out


def write_token_store(docs: DataFrame, path: str, vocabulary: str, end_id: int = 0, segment_ids: int = 1 << 19, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode all texts in ascending document order and write them as segments of about ``segment_ids`` ids.

    Every document ends with ``end_id``; a null or empty text is that id alone. A longer
    document gets a longer segment. Repeated document ids keep all their rows, next to each
    other. Other columns are ignored. ``path`` must not exist.
    """
    prepare_workers(docs.sparkSession)
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    ordered = source.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = T.StructType([
        T.StructField("part", T.IntegerType()),
        T.StructField("part_start", T.LongType()),
        T.StructField("n_ids", T.LongType()),
        T.StructField("doc_ids", T.ArrayType(source.schema["doc_id"].dataType)),
        T.StructField("doc_ends", T.ArrayType(T.LongType())),
        T.StructField("codes", T.BinaryType()),
    ])

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, start = encoder(vocabulary).encode, TaskContext.get().partitionId(), 0
        held: list[tuple[np.ndarray, np.ndarray, list]] = []

        def segment() -> pa.RecordBatch:
            nonlocal start
            ids = np.concatenate([h[0] for h in held])
            ends = np.cumsum(np.concatenate([h[1] for h in held]))
            row = {"part": part, "part_start": start, "n_ids": len(ids), "doc_ids": [d for h in held for d in h[2]], "doc_ends": ends.tolist(), "codes": encode_ids(ids)}
            start += len(ids)
            held.clear()
            return pa.RecordBatch.from_pylist([row], schema=arrow_schema)

        arrow_schema = None
        for batch in text_slices(batches, "text"):
            if arrow_schema is None:
                key = batch.schema.field("doc_id").type
                arrow_schema = pa.schema([("part", pa.int32()), ("part_start", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(key)), ("doc_ends", pa.list_(pa.int64())), ("codes", pa.binary())])
            ids, first = with_end_ids(*encode(batch.column("text")), end_id)
            held.append((ids, np.diff(first), batch.column("doc_id").to_pylist()))
            if sum(len(h[0]) for h in held) >= segment_ids:
                yield segment()
        if held:
            yield segment()

    ordered.mapInArrow(segments, schema).write.parquet(path)


def _placed_segments(spark: SparkSession, path: str) -> DataFrame:
    """Segments with ``start``, the number of ids in the store before them."""
    stored = spark.read.parquet(path)
    # One row per writing task, so the running total and its broadcast stay small.
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return stored.join(F.broadcast(parts), "part").withColumn("start", F.col("before") + F.col("part_start"))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, the end id included.
    """
    placed = _placed_segments(spark, path).select("start", "doc_ids", "doc_ends", "codes")
    doc_type = placed.schema["doc_ids"].dataType.elementType
    schema = T.StructType([T.StructField("doc_id", doc_type), T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType())])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                codes = DirectCodes(batch.column("codes")[i].as_py())
                ends = np.array(batch.column("doc_ends")[i].as_py(), np.int64)
                starts = np.concatenate(([0], ends[:-1]))
                ids = [codes.ids(a, b).astype("<u4").tobytes() for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([batch.column("doc_ids")[i].values, pa.array(starts + batch.column("start")[i].as_py()), pa.array(ids, pa.binary())], names=schema.names)

    return placed.mapInArrow(documents, schema)


def tokens_at(spark: SparkSession, path: str, positions: DataFrame) -> DataFrame:
    """The stored id at each ``position`` (counted over the whole store); positions outside it give no row."""
    starts = _placed_segments(spark, path).select("start", "n_ids", "codes")
    # Segments are found by the range blocks they touch, so no position meets every segment.
    width = 1 << 19
    blocks = starts.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / width), F.floor((F.col("start") + F.col("n_ids") - 1) / width))))
    found = positions.select(F.col("position").cast("long"), F.floor(F.col("position") / width).alias("block")).join(blocks, "block")
    found = found.where((F.col("position") >= F.col("start")) & (F.col("position") < F.col("start") + F.col("n_ids")))
    grouped = found.groupBy("start").agg(F.collect_set("position").alias("positions")).join(starts, "start")

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                codes, start = DirectCodes(batch.column("codes")[i].as_py()), batch.column("start")[i].as_py()
                at = batch.column("positions")[i].as_py()
                yield pa.RecordBatch.from_pydict({"position": pa.array(at, pa.int64()), "id": pa.array([codes[p - start] for p in at], pa.int64())})

    return grouped.select("start", "positions", "codes").mapInArrow(look_up, "position long, id long")

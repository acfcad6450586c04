"""Links between vectors of high cosine similarity by epsilon grid order.

Vectors of length 1 with a cosine of at least ``c`` lie within ``sqrt(2 - 2c)`` of each other.
They are rotated so that their leading dimensions carry the most variance, and sorted by
the cells of a grid of that width over these dimensions. Sorted vectors are cut into blocks.
Two blocks are compared only if their bounding boxes come within reach; comparing them
splits both again and again, drops the parts that are provably too far apart, and
multiplies what is left. A comparison returns each vector's number of links and one member of its
component, so large groups of similar vectors never become pairs of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.stored import stored
from shoplens.llm.text_units import prepare_workers

LEADING = 8
# Vectors used to find the rotation; any rotation gives the same links.
MAX_SAMPLE = 20_000
BLOCK_ROWS = 4_096
LEAF_ROWS = 256


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """Distinct usable vectors as ``id`` (smallest of the equal ones), ``copies`` and ``vector``.

    Null and zero vectors and those with null or non-finite components are left out.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vector").isNotNull()).where(finite & F.exists("vector", lambda x: x != 0))
    return usable.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))


def unit_rows(column: pa.Array) -> np.ndarray:
    """Vectors of the same dimension as rows of length 1."""
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    # Division by the largest component first keeps the squares of extreme values finite.
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def leading_axes(sample: np.ndarray) -> np.ndarray:
    """Orthonormal axes, those of the most variance first."""
    if len(sample) < 2:
        return np.eye(sample.shape[1] if sample.ndim == 2 and sample.size else 1)
    return np.linalg.eigh(np.cov(sample.T).reshape(sample.shape[1], -1))[1][:, ::-1]


def within_reach(one: np.ndarray, two: np.ndarray, reach: float) -> bool:
    """Whether the bounding boxes of two sets of points come within ``reach``."""
    gap = np.maximum(0, np.maximum(one.min(0) - two.max(0), two.min(0) - one.max(0)))
    return float(gap @ gap) <= reach * reach


def join_intervals(one: np.ndarray, two: np.ndarray, least: float, reach: float, at: tuple[int, int] = (0, 0)) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs of two sorted sets of unit vectors with a product of at least ``least``, one part after the other."""
    if not within_reach(one[:, :LEADING], two[:, :LEADING], reach):
        return
    if len(one) <= LEAF_ROWS and len(two) <= LEAF_ROWS:
        i, j = np.nonzero(one @ two.T >= least)
        if len(i):
            yield i + at[0], j + at[1]
    elif len(one) >= len(two):
        half = len(one) // 2
        yield from join_intervals(one[:half], two, least, reach, at)
        yield from join_intervals(one[half:], two, least, reach, (at[0] + half, at[1]))
    else:
        half = len(two) // 2
        yield from join_intervals(one, two[:half], least, reach, at)
        yield from join_intervals(one, two[half:], least, reach, (at[0], at[1] + half))


def first_reachable(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Lowest position that each position reaches through links ``a`` - ``b`` and those already in ``label``."""
    while True:
        low = np.minimum(label[a], label[b])
        lower = label.copy()
        for end in (label[a], label[b]):
            np.minimum.at(lower, end, low)
        # Every position must name a root again before links move roots.
        while not np.array_equal(lower, lower[lower]):
            lower = lower[lower]
        if np.array_equal(lower, label):
            return label
        label = lower


def count_links(one: np.ndarray, two: np.ndarray | None, copies: np.ndarray, least: float, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of every vector of two blocks (or within one) to the other's, and the first position that it reaches by them.

    ``copies`` weighs the vectors of both blocks, ``one`` first. Pairs are counted part by part and never kept.
    """
    shift = 0 if two is None else len(one)
    links, label = np.zeros(len(copies), np.int64), np.arange(len(copies))
    for i, j in join_intervals(one, one if two is None else two, least, reach):
        if two is None:
            once = i < j
            i, j = i[once], j[once]
        j = j + shift
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        label = first_reachable(label, i, j)
    return links, label


def vector_links(vectors: DataFrame, least: float) -> DataFrame:
    """Links between distinct vectors with a cosine of at least ``least``.

    Returns ``id``, ``links`` (linked vectors, copies included) and ``other`` (a vector of the same
    component) in up to one row per vector and block that it has links with. The rows of an id add up to
    all its links, and the pairs of ``id`` and ``other`` connect whatever is linked. Only vectors
    of the same dimension are compared.
    """
    reach = float(np.sqrt(max(0.0, 2 - 2 * least))) + 1e-9
    found = vectors.select("id", F.col("copies").alias("links"), F.col("id").alias("other")).limit(0)
    for row in vectors.groupBy(F.size("vector").alias("size")).count().collect():
        mine = vectors.where(F.size("vector") == row["size"]).select("id", "copies", "vector")
        share = MAX_SAMPLE / row["count"]
        sample = mine.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < min(1.0, share) * 1_000_000).select("vector").toArrow()
        axes = leading_axes(unit_rows(sample.column("vector").combine_chunks()) if sample.num_rows else np.zeros((0, row["size"])))
        found = found.union(_compare_blocks(_blocks(mine, axes, reach), least, reach))
    return found


def _blocks(vectors: DataFrame, axes: np.ndarray, reach: float) -> DataFrame:
    """Vectors on the given axes in grid order, cut into blocks of ``BLOCK_ROWS`` with their bounding boxes."""
    id_type = vectors.schema["id"].dataType.simpleString()

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                turned = unit_rows(batch.column("vector")) @ axes
                cells = np.floor(turned[:, :LEADING] / reach).astype(np.int64)
                lists = [pa.array(list(m), pa.list_(t)) for m, t in ((cells, pa.int64()), (turned, pa.float64()))]
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("copies"), *lists], names=["id", "copies", "cell", "unit"])

    turned = vectors.mapInArrow(rotate, f"id {id_type}, copies long, cell array<bigint>, unit array<double>")
    # The upper bits of the place number the partition, the lower 33 count its rows.
    ordered = stored(turned.repartitionByRange("cell", "id").sortWithinPartitions("cell", "id").withColumn("place", F.monotonically_increasing_id()).drop("cell"))
    part = F.shiftright("place", 33)
    before = F.coalesce(F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("rows")).select("part", before.alias("before"))
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    numbered = ordered.withColumn("part", part).join(F.broadcast(parts), "part").withColumn("block", F.floor(rank / BLOCK_ROWS))

    leading = [F.get("unit", F.lit(k)) for k in range(min(LEADING, len(axes)))]
    rows = F.array_sort(F.collect_list(F.struct("place", "id", "copies", "unit")))
    blocks = numbered.groupBy("block").agg(rows.alias("rows"), F.array(*map(F.min, leading)).alias("low"), F.array(*map(F.max, leading)).alias("high"))
    return stored(blocks.select("block", "low", "high", F.col("rows.id").alias("ids"), F.col("rows.copies").alias("copies"), F.flatten("rows.unit").alias("points")))


def _compare_blocks(blocks: DataFrame, least: float, reach: float) -> DataFrame:
    """Count the links between all blocks whose bounding boxes come within reach."""
    id_type = blocks.schema["ids"].dataType.elementType.simpleString()

    # Blocks meet in the cells of the first dimension that their boxes touch; the first common cell counts.
    first, last = F.floor(F.element_at("low", 1) / reach), F.floor((F.element_at("high", 1) + reach) / reach)
    boxes = blocks.select("block", "low", "high", first.alias("first"), F.explode(F.sequence(first, last)).alias("cell"))
    one = boxes.select(*(F.col(c).alias(f"one_{c}") for c in ("block", "low", "high", "first")), "cell")
    two = boxes.select(*(F.col(c).alias(f"two_{c}") for c in ("block", "low", "high", "first")), "cell")
    sides = F.arrays_zip(F.col("one_low").alias("a"), F.col("one_high").alias("b"), F.col("two_low").alias("c"), F.col("two_high").alias("d"))
    gaps = F.transform(sides, lambda s: F.greatest(F.lit(0.0), s["a"] - s["d"], s["c"] - s["b"]))
    distance = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
    near = one.join(two, "cell").where("one_block <= two_block and cell = greatest(one_first, two_first)").where(distance <= reach * reach)

    tasks = near.select("one_block", "two_block")
    for side in ("one", "two"):
        tasks = tasks.join(blocks.select(*(F.col(c).alias(f"{side}_{c}") for c in ("block", "ids", "copies", "points"))), f"{side}_block")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                same = batch.column("one_block")[i] == batch.column("two_block")[i]
                ids, copies, points = ([batch.column(f"{side}_{c}")[i].values.to_numpy() for side in ("one", "two")[: 1 if same else 2]] for c in ("ids", "copies", "points"))
                matrices = [p.reshape(len(n), -1) for p, n in zip(points, ids)]
                links, label = count_links(matrices[0], None if same else matrices[1], np.concatenate(copies), least, reach)
                linked, ids = np.flatnonzero(links), np.concatenate(ids)
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(links[linked]), pa.array(ids[label[linked]])], names=["id", "links", "other"])

    return tasks.select("one_block", "two_block", *(f"{side}_{c}" for side in ("one", "two") for c in ("ids", "copies", "points"))).mapInArrow(compare, f"id {id_type}, links long, other {id_type}")


def similar_vectors(vectors: DataFrame, least: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Group vectors by links of a cosine of at least ``least``, computed in double precision.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable, itself included) and ``kept`` (whether that is the vector
    itself). Equal vectors are compared once and link with each other. Null and zero vectors and those
    with null or non-finite components link with nothing. Ids must be unique integers; other
    columns are ignored.
    """
    prepare_workers(vectors.sparkSession)
    source = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    distinct = stored(distinct_vectors(source))
    found = stored(vector_links(distinct, least))
    neighbours = found.groupBy("id").agg(F.sum("links").alias("linked"))
    labels = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    classes = distinct.select("vector", F.col("id").alias("class_id"), "copies").join(neighbours, F.col("class_id") == F.col("id"), "left").drop("id").join(labels, F.col("class_id") == F.col("id"), "left").drop("id")
    joined = source.join(classes, "vector", "left")
    links = F.coalesce(F.col("copies") - 1 + F.coalesce("linked", F.lit(0)), F.lit(0)).cast("long")
    component = F.coalesce("component", "class_id", "id")
    return joined.select(F.col("id").alias("vec_id"), links.alias("n_links"), component.cast("long").alias("component_id"), (component == F.col("id")).alias("kept"))

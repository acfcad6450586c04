"""Near-duplicate documents by one-permutation MinHash and exact confirmation.

A document is the set of its distinct five-word shingles. Documents with the same set form
a class and only its smallest id goes on. One hash per shingle fills the bins of a signature;
empty bins borrow from full ones by optimal densification. Bands of the signature put
similar documents into common buckets.

In very large buckets every document is first compared with a few centres only, by a short sketch of the
signature, so the pairs grow with the documents and not with their square. The most similar pairs of each
document are confirmed on full sets. Such buckets get new centres, turn by turn, until few documents are
left outside their largest group or a turn confirms no further link. Then every bucket is compared in full by sketches, which
gives neighbourhoods: documents joined by chains of similar sketches. The full sets of a neighbourhood meet in
one task, or in blocks if it is large, and only links that join two groups leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.components import connected_components
from shoplens.llm.stored import stored
from shoplens.llm.text_units import mix, prepare_workers, shingle_sets, text_slices

BINS = 128
BAND_BINS = 4
# Pairs whose sketches agree in fewer bins than this are not compared in full. A pair at a
# similarity of 0.75 agrees in 98 bins on average, with a deviation of 5.
LEAST_AGREEMENT = 70
# Documents of a bucket that others are compared with in the first, second and any later turn, and
# how many of its most similar pairs a document then has confirmed.
CENTRES = (2, 16, 48)
CONFIRMED = (1, 12, 24)
# Centres that a document names in one bucket.
NAMED = 3
# Documents on each side of one full comparison; larger buckets and neighbourhoods are cut into blocks of this size.
BLOCK_ROWS = 2_048
# Where full sets are compared, a document counts once more for every so many shingles.
BLOCK_SHINGLES = 500
# Comparisons with no more rows than this on both sides together are made at once for many buckets.
FEW_ROWS = 40

# For an empty bin, the bins to borrow from in turn; the order depends on the bin alone.
_DONORS = (mix(np.arange(1024 * BINS, dtype=np.uint64)) % np.uint64(BINS)).astype(np.int64).reshape(1024, BINS)
_BIN_STARTS = np.arange(BINS, dtype=np.uint64) << np.uint64(57)


def signature(shingles: np.ndarray) -> np.ndarray:
    """One-permutation MinHash of sorted distinct shingle hashes, densified; at least one is needed."""
    at = np.searchsorted(shingles, _BIN_STARTS)
    found = shingles[np.minimum(at, len(shingles) - 1)]
    full = (at < len(shingles)) & (found >> np.uint64(57) == np.arange(BINS, dtype=np.uint64))
    values = (mix(found) & np.uint64(0x7FFFFFFF)).astype(np.int32)
    empty = np.flatnonzero(~full)
    for donors in _DONORS:
        if not len(empty):
            break
        source = donors[empty]
        useful = full[source]
        values[empty[useful]] = values[source[useful]]
        empty = empty[~useful]
    values[empty] = values[np.flatnonzero(full)[0]]
    return values


def sketch(values: np.ndarray) -> np.ndarray:
    """The lowest four bits of every bin, 16 bins to a number."""
    low = (values & 15).astype(np.uint8)
    return (low[::2] | low[1::2] << 4).view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """Per document: set size, a 128-bit digest of the set, the signature and its sketch (null for an empty set)."""
    prepare_workers(docs.sparkSession)
    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_shingles", T.LongType()), T.StructField("set_digest", T.BinaryType()), T.StructField("signature", T.BinaryType()), T.StructField("sketch", T.ArrayType(T.LongType()))])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sizes, digests, signed, sketches = [], [], [], []
            for shingles in shingle_sets(batch.column("text")):
                sizes.append(len(shingles))
                if len(shingles):
                    digests.append(np.array([shingles.sum(dtype=np.uint64), mix(shingles).sum(dtype=np.uint64)]).tobytes())
                    values = signature(shingles)
                    signed.append(values.tobytes())
                    sketches.append(sketch(values))
                else:
                    digests.append(None)
                    signed.append(None)
                    sketches.append(None)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signed, pa.binary()), pa.array(sketches, pa.list_(pa.int64()))], names=schema.names)

    return docs.mapInArrow(sign, schema)


def shingle_arrays(docs: DataFrame) -> DataFrame:
    """The full shingle set of every document as an array of hashes."""
    schema = T.StructType([docs.schema["doc_id"], T.StructField("shingles", T.ArrayType(T.LongType()))])

    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"))]
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets)))], names=schema.names)

    return docs.mapInArrow(arrays, schema)


def band_buckets(signed: DataFrame) -> DataFrame:
    """One row per document and band, with the bucket that the band's bins choose."""
    width = 4 * BAND_BINS
    bands = F.sequence(F.lit(0), F.lit(BINS // BAND_BINS - 1))
    rows = signed.select("doc_id", F.explode(bands).alias("band"), "signature")
    return rows.select("doc_id", F.xxhash64("band", F.expr(f"substring(signature, band * {width} + 1, {width})")).alias("bucket"))


def agreement(one: Column, two: Column) -> Column:
    """Number of bins in which two sketches agree."""

    def differing(a: Column, b: Column) -> Column:
        bits = a.bitwiseXOR(b)
        for shift in (1, 2, 3):
            bits = bits.bitwiseOR(F.shiftrightunsigned(a.bitwiseXOR(b), shift))
        return F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))

    return F.lit(BINS) - F.aggregate(F.zip_with(one, two, differing), F.lit(0), lambda total, n: total + n)


def star_pairs(placed: DataFrame, turn: int) -> DataFrame:
    """Link the documents of every bucket to the bucket's few centres of this turn.

    ``placed`` has ``doc_id``, ``bucket``, ``component``, ``company`` and ``sketch``. The first centre is
    the document with the most company in all its buckets, which is the one most like the others.
    The others are drawn anew per bucket and turn, so that a document meets different ones
    in its different buckets. After the first turn only documents outside the first centre's
    group look for links; as they are few, they meet more centres each turn.

    In each bucket a document names the centres of other components whose sketches agree best with
    its own, so the pairs stay in proportion to the rows. Its best ones over all buckets are returned.
    """
    last = len(CENTRES) - 1
    document = F.struct("doc_id", "component", "sketch").alias("centre")
    first = placed.groupBy("bucket").agg(F.min_by(document, F.struct(-F.col("company"), "doc_id")).alias("centre"))
    drawn = F.row_number().over(Window.partitionBy("bucket").orderBy(F.xxhash64("doc_id", "bucket", F.lit(turn)), "doc_id"))
    others = placed.withColumn("drawn", drawn).where(F.col("drawn") < CENTRES[min(turn, last)]).select("bucket", document, F.lit(None).alias("main"))
    centres = first.select("bucket", "centre", F.col("centre.component").alias("main")).union(others).groupBy("bucket").agg(F.collect_list("centre").alias("centres"), F.max("main").alias("main"))

    seekers = placed.join(centres, "bucket")
    if turn:
        seekers = seekers.where("component != main")
    foreign = F.filter("centres", lambda c: c["component"] != F.col("component"))
    rated = F.transform(foreign, lambda c: F.struct(agreement(c["sketch"], F.col("sketch")).alias("agreement"), c["doc_id"].alias("doc_id")))
    best = F.slice(F.sort_array(F.filter(rated, lambda c: c["agreement"] >= LEAST_AGREEMENT), asc=False), 1, NAMED)
    named = seekers.select("doc_id", F.explode(best).alias("best")).select("doc_id", F.col("best.doc_id").alias("centre"), "best.agreement").distinct()
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("agreement"), "centre"))
    chosen = named.withColumn("rank", rank).where(F.col("rank") <= CONFIRMED[min(turn, last)])
    return chosen.select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")).distinct()


def differing_bins(words: np.ndarray) -> np.ndarray:
    """How many of the 16 bins in each word differ, where ``words`` is the exclusive or of two sketches."""
    bits = words | words >> np.uint64(2)
    bits |= bits >> np.uint64(1)
    return np.bitwise_count(bits & np.uint64(0x1111111111111111))


def agreeing_rows(one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs of two sets of sketches that agree in at least ``LEAST_AGREEMENT`` bins."""
    found = []
    step = max(1, (1 << 17) // max(1, len(two)))
    for start in range(0, len(one), step):
        differing = np.zeros((len(one[start : start + step]), len(two)), np.uint8)
        for word in range(one.shape[1]):
            differing += differing_bins(one[start : start + step, word, None] ^ two[None, :, word])
        i, j = np.nonzero(differing <= BINS - LEAST_AGREEMENT)
        found.append((i + start, j))
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def spanning_links(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Positions of pairs that connect the numbers below ``n`` as all pairs do, without a circle."""
    labels, at, kept = np.arange(n), np.arange(len(a)), [np.zeros(0, np.int64)]
    while True:
        one, two = labels[a[at]], labels[b[at]]
        at, one, two = (values[one != two] for values in (at, one, two))
        if not len(at):
            return np.concatenate(kept)
        # Every group is hung below one group of a lower number.
        high, first = np.unique(np.maximum(one, two), return_index=True)
        kept.append(at[first])
        parents = np.arange(n)
        parents[high] = np.minimum(one, two)[first]
        while (parents[parents] != parents).any():
            parents = parents[parents]
        labels = parents[labels]


def largest_groups(placed: DataFrame, load: Column) -> DataFrame:
    """Buckets with several components: the largest one as ``main``, its ``load`` as ``largest`` and that of all as ``n``."""
    parts = placed.groupBy("bucket", "component").agg(F.sum(load).alias("n"))
    return parts.groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("n"), F.max("n").alias("largest")).where("n > largest")


def facing_blocks(placed: DataFrame, load: Column) -> DataFrame:
    """Place the documents of every bucket so that all pairs of different components meet.

    Documents of a bucket's largest component only meet those outside it, so a bucket costs its size times
    the number of documents outside. Rows with ``seeks`` are to be compared with the others of the same ``bucket``, ``block``
    and ``seekers``. Each side has a load of about ``BLOCK_ROWS``, however large the bucket is.
    """

    def blocks(total: Column) -> Column:
        return F.ceil(total / BLOCK_ROWS).cast("int")

    rows = placed.join(largest_groups(placed, load), "bucket").withColumns({"outside": blocks(F.col("n") - F.col("largest")), "all": blocks(F.col("n")), "drawn": F.xxhash64("doc_id")})
    kept = ["bucket", "doc_id", "component", "n_shingles", "sketch"]
    members = rows.select(*kept, F.lit(False).alias("seeks"), F.pmod("drawn", "all").alias("block"), F.explode(F.sequence(F.lit(0), F.col("outside") - 1)).alias("seekers"))
    seekers = rows.where("component != main").select(*kept, F.lit(True), F.explode(F.sequence(F.lit(0), F.col("all") - 1)), F.pmod("drawn", "outside"))
    return members.union(seekers)


def similar_rows(ends: np.ndarray, components: np.ndarray, sizes: np.ndarray, seeks: np.ndarray, sketches: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a seeking and another row that may be near copies by their sketches and set sizes.

    Rows pair up within the comparison that they belong to, the ``i``-th from ``ends[i]`` up to ``ends[i + 1]``, if their components differ.
    """
    sketches = sketches.view(np.uint64).reshape(len(seeks), -1)
    counts = np.diff(ends)
    owner = np.repeat(np.where(counts > FEW_ROWS, -1, np.arange(len(counts))), counts)
    found = []
    for step in range(1, min(FEW_ROWS, counts.max(initial=0))):
        a = np.flatnonzero((owner[step:] == owner[:-step]) & (owner[step:] >= 0) & (seeks[step:] != seeks[:-step]))
        a = a[differing_bins(sketches[a] ^ sketches[a + step]).sum(axis=1) <= BINS - LEAST_AGREEMENT]
        found.append((np.where(seeks[a], a, a + step), np.where(seeks[a], a + step, a)))
    for i in np.flatnonzero(counts > FEW_ROWS):
        inside = seeks[ends[i] : ends[i + 1]]
        one, two = ends[i] + np.flatnonzero(inside), ends[i] + np.flatnonzero(~inside)
        if len(one) and len(two):
            a, b = agreeing_rows(sketches[one], sketches[two])
            a, b = one[a], two[b]
            differ = components[a] != components[b]
            found.append((a[differ], b[differ]))
    a, b = (np.concatenate([np.zeros(0, np.int64), *side]) for side in (zip(*found) if found else ((), ())))
    possible = (components[a] != components[b]) & (100 * np.minimum(sizes[a], sizes[b]) >= percent * np.maximum(sizes[a], sizes[b]))
    return a[possible], b[possible]


def neighbourhoods(placed: DataFrame, percent: int) -> DataFrame:
    """``id`` and ``component`` of documents joined by chains of pairs that share a bucket and may be near copies.

    ``placed`` is as for ``star_pairs``, with ``n_shingles``. Pairs within one of its components do not count.
    """
    id_type = placed.schema["doc_id"].dataType.simpleString()
    met = facing_blocks(placed, F.lit(1)).groupBy("bucket", "block", "seekers").agg(F.collect_list(F.struct("doc_id", "component", "n_shingles", "seeks", "sketch")).alias("rows"))
    columns = met.select(*(F.col(f"rows.{c}").alias(c) for c in ("doc_id", "component", "n_shingles", "seeks")), F.flatten("rows.sketch").alias("sketch"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, *rows, sketches = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("doc_id", "component", "n_shingles", "seeks", "sketch"))
            ends = np.cumsum([0, *batch.column("doc_id").value_lengths().to_numpy()])
            a, b = similar_rows(ends, *rows, sketches, percent)
            # A document may stand on both sides and in many buckets.
            ids, number = np.unique(ids, return_inverse=True)
            a, b = number[a], number[b]
            kept = spanning_links(a, b, len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids[side[kept]], batch.column("doc_id").type.value_type) for side in (a, b)], names=["a", "b"])

    return connected_components(columns.mapInArrow(compare, f"a {id_type}, b {id_type}"))


def joining_pairs(a: np.ndarray, b: np.ndarray, groups: np.ndarray, shingles: np.ndarray, ends: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Row pairs that are near copies by their full sets and join two groups that no earlier pair has joined.

    ``a`` is sorted. The set of row ``i`` is ``shingles[ends[i] : ends[i + 1]]``.
    """
    found = []
    if not len(a):
        return found
    distinct, codes = np.unique(shingles, return_inverse=True)
    marked, sizes, groups = np.zeros(len(distinct), bool), np.diff(ends), groups.copy()
    starts = np.flatnonzero(np.diff(a, prepend=-1))
    for i, partners in zip(a[starts].tolist(), np.split(b, starts[1:])):
        own = codes[ends[i] : ends[i + 1]]
        marked[own] = True
        for j in partners[groups[partners] != groups[i]].tolist():
            if groups[j] == groups[i]:
                continue
            common = np.count_nonzero(marked[codes[ends[j] : ends[j + 1]]])
            if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                found.append((i, j))
                groups[groups == groups[j]] = groups[i]
        marked[own] = False
    return found


def remaining_links(placed: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links that join the components of ``placed`` as all near copies among documents of common buckets do."""
    near = stored(neighbourhoods(placed, percent).select(F.col("id").alias("doc_id"), F.col("component").alias("bucket")))
    facing = facing_blocks(placed.drop("bucket", "company").dropDuplicates(["doc_id"]).join(near, "doc_id"), F.expr(f"1 + n_shingles div {BLOCK_SHINGLES}"))
    sets = shingle_arrays(docs.join(near, "doc_id", "left_semi"))
    id_type = placed.schema["doc_id"].dataType.simpleString()

    def confirm(table: pa.Table) -> pa.Table:
        ids, components, sizes, seeks = (table.column(c).to_numpy() for c in ("doc_id", "component", "n_shingles", "seeks"))
        sketches, shingles = (table.column(c).combine_chunks() for c in ("sketch", "shingles"))
        _, groups = np.unique(components, return_inverse=True)
        a, b = similar_rows(np.array([0, len(ids)]), groups, sizes, seeks, sketches.flatten().to_numpy(), percent)
        order = np.argsort(a, kind="stable")
        a, b = a[order], b[order]
        pairs = np.array(joining_pairs(a, b, groups, shingles.flatten().to_numpy(), np.cumsum([0, *sizes]), percent), np.int64).reshape(-1, 2)
        type_ = table.schema.field("doc_id").type
        return pa.table({"a": pa.array(ids[pairs[:, 0]], type_), "b": pa.array(ids[pairs[:, 1]], type_)})

    return facing.join(sets, "doc_id").groupBy("bucket", "block", "seekers").applyInArrow(confirm, f"a {id_type}, b {id_type}")


def confirmed_links(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Keep pairs with ``100 * intersection >= percent * union`` on full shingle sets."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(shingle_arrays(docs.join(wanted, "doc_id", "left_semi")))
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("a_shingles"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("b_shingles"))
    common = F.size(F.array_intersect("a_shingles", "b_shingles"))
    sized = pairs.join(left, "a").join(right, "b").select("a", "b", common.alias("common"), (F.size("a_shingles") + F.size("b_shingles")).alias("total"))
    return sized.where(100 * F.col("common") >= percent * (F.col("total") - F.col("common"))).select("a", "b")


def near_duplicate_groups(docs: DataFrame, percent: int = 75, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents that are linked by chains of near copies.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (smallest
    id reachable by links, itself included) and ``kept`` (whether that is the document
    itself). Null, empty and blank texts have no shingles and link with nothing. Ids must be
    unique and not null; other columns are ignored; an empty table gives an empty result.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    signed = stored(signatures(source))
    classes = stored(signed.where("n_shingles > 0").groupBy("set_digest", "n_shingles").agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"), F.first("sketch").alias("sketch")))
    groups = signed.select("doc_id", "n_shingles", "set_digest").join(classes.select("set_digest", "n_shingles", F.col("doc_id").alias("class_id")), ["set_digest", "n_shingles"], "left")

    buckets = band_buckets(classes)
    shared = stored(buckets.join(buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket"))
    company = shared.groupBy("doc_id").agg(F.sum("n").alias("company")).join(classes.select("doc_id", "n_shingles", "sketch"), "doc_id")
    placed = shared.join(company, "doc_id").select("doc_id", "bucket", "company", "n_shingles", "sketch", F.col("doc_id").alias("component"))
    placed = stored(placed)
    links, labels, turn = None, None, 0
    while True:
        wide = largest_groups(placed, F.lit(1)).where(F.col("n") - F.col("largest") > BLOCK_ROWS)
        crowded = stored(placed.join(wide.select("bucket"), "bucket", "left_semi"))
        last = crowded.isEmpty()
        found = None if last else stored(confirmed_links(stored(star_pairs(crowded, turn)), source, percent))
        if last or found.isEmpty():
            last, found = True, stored(remaining_links(placed, source, percent))
            if found.isEmpty():
                break
        links = found if links is None else links.union(found)
        labels = connected_components(links)
        if last:
            break
        placed = stored(placed.drop("component").join(labels, F.col("doc_id") == F.col("id"), "left").select("doc_id", "bucket", "company", "n_shingles", "sketch", F.coalesce("component", "doc_id").alias("component")))
        turn += 1
    if labels is not None:
        groups = groups.join(labels, F.col("class_id") == F.col("id"), "left")
    else:
        groups = groups.withColumn("component", F.lit(None).cast(groups.schema["doc_id"].dataType))
    component = F.coalesce("component", "class_id", "doc_id")
    return groups.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))

"""Near-duplicate documents: similarity sketches, banding, and a check on full shingle sets.

Every document is the set of its distinct word shingles.  Two documents are
linked when the Jaccard similarity of their sets reaches a percentage, and a
group is whatever links connect.

1. *Sketch.*  Rounds of hashed bin placement fill a fixed number of coordinates:
   in each round every shingle falls into one bin, and a bin keeps the least
   value of the first round that reached it.  Coordinates still empty after as
   many rounds as there are bins take the least value of one more round each, so
   every coordinate fills whatever the size of the set.  The share of equal
   coordinates of two sketches is concentrated around the similarity.
2. *Banding.*  Documents that agree in all coordinates of a band meet in a bucket.
   Documents with equal sets are one node from here on.
3. *Exact check.*  Within a bucket all nodes are compared with one centre, then
   with the node that most others were linked to.  What these stars leave apart
   is compared in blocks of bounded size.  A link counts only after the full
   sets of both ends have been intersected.

No bucket is cut off at a size, no task holds a bucket, and copies are never
expanded into pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.components import connected_components
from tidepool.llm.words import U64, mix, parts, word_hashes
from tidepool.session import stage
from tidepool.sources.tables import load

COORDINATES = 768
ROWS = 5
BLOCK = 256
_EMPTY = U64(0xFFFFFFFFFFFFFFFF)


def _factor(i: int) -> np.uint64:
    return mix(np.array([i + 1], np.uint64))[0] | U64(1)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer words than ``width`` is one shingle; one without words
    has none.
    """
    words, rows = word_hashes(texts)
    hashes = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for i in range(width if len(hashes) else 0):
        hashes = mix(hashes + words[i : i + len(hashes)])
    out = []
    for first, last in zip(rows[:-1], rows[1:]):
        if last - first >= width:
            out.append(np.unique(hashes[first : last - width + 1]))
        elif last > first:
            short = U64(last - first)
            for word in words[first:last]:
                short = mix(np.array([short ^ word], np.uint64))[0]
            out.append(np.array([short], np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def sketches(sets: list[np.ndarray], size: int = COORDINATES) -> np.ndarray:
    """One row of ``size`` filled coordinates for each non-empty set."""
    table = np.full((len(sets), size), _EMPTY)
    flat = table.reshape(-1)
    hashes = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    lengths = np.array([len(s) for s in sets])
    base = np.repeat(np.arange(len(sets)) * size, lengths)
    for turn in range(2 * size):
        if not len(hashes):
            break
        placed = hashes * _factor(turn)
        placed ^= placed >> U64(32)
        value = ((placed * U64(0xD6E8FEB86659FD93)) >> U64(12)) | U64(turn << 52)
        spot = base + ((placed % U64(size)).astype(np.int64) if turn < size else turn - size)
        np.minimum.at(flat, spot, value)
        open_rows = (table == _EMPTY).any(axis=1)
        if not open_rows.all():
            keep = open_rows[base // size]
            hashes, base = hashes[keep], base[keep]
    return table


def band_count(percent: int) -> int:
    """How many bands miss a pair at the limit less than once in a million times, as far as the sketch has coordinates."""
    missed = 1 - (percent / 100) ** ROWS
    return min(COORDINATES // ROWS, math.ceil(math.log(1e-6) / math.log(missed))) if 0 < missed < 1 else 1


def _signatures(width: int, count: int):
    schema = pa.schema([
        ("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.binary()),
        ("bands", pa.list_(pa.int64())), ("sketch", pa.binary()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text"):
                sets = shingle_sets(part.column("text"), width)
                filled = [s for s in sets if len(s)]
                table = sketches(filled)
                bands = np.zeros((len(filled), count), np.uint64)
                for row in range(ROWS):
                    bands = mix(bands + table[:, row : count * ROWS : ROWS])
                bands = (bands * U64(count) + np.arange(count, dtype=np.uint64)).view(np.int64)
                small = (table & U64(255)).astype(np.uint8)
                at = iter(range(len(filled)))
                places = [next(at) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").cast(pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([None if p is None else bands[p] for p in places], pa.list_(pa.int64())),
                    pa.array([None if p is None else small[p].tobytes() for p in places], pa.binary()),
                ], schema=schema)

    return run


def _full_sets(width: int):
    schema = pa.schema([("node", pa.binary()), ("shingles", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text"):
                sets = [s for s in shingle_sets(part.column("text"), width) if len(s)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                ], schema=schema)

    return run


def _least_agreement(percent: int) -> float:
    """The share of equal coordinates that a linked pair at the limit falls short of once in 30,000 times."""
    share = percent / 100
    return share - 4 * (share * (1 - share) / COORDINATES) ** 0.5


def _agree(least: float):
    """Keep the pairs whose sketches agree in at least the share ``least`` of coordinates."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, COORDINATES)
                for c in ("sketch_a", "sketch_b")
            )
            yield batch.select(["a", "b"]).filter(pa.array((left == right).mean(axis=1) >= least))

    return run


def _between_parts(least: float, slack: float):
    """Likely pairs between the members of two blocks that lie in different components.

    ``far`` has a member's exact distances from the centre and the hub of its
    bucket.  Jaccard distance obeys the triangle inequality, so members whose
    distances differ by more than ``slack`` can't be linked.  Nor can members
    whose sets differ in size by more than that share.  A pair that shares
    several buckets comes from the first of them only.
    """
    schema = pa.schema([("a", pa.binary()), ("b", pa.binary())])

    def side(members: pa.Array, lo: int, hi: int):
        rows = members.values.slice(lo, hi - lo)
        far = [rows.field(name).to_numpy(zero_copy_only=False) for name in ("from_centre", "from_hub")]
        size = rows.field("n_shingles").to_numpy(zero_copy_only=False)
        bands = np.array(rows.field("bands").to_pylist(), np.int64)
        table = np.frombuffer(b"".join(rows.field("sketch").to_pylist()), np.uint8).reshape(-1, COORDINATES)
        return np.array(rows.field("node").to_pylist(), object), np.array(rows.field("component").to_pylist(), object), far, size, table, bands

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column("left"), batch.column("right")]
            spans = [c.offsets.to_pylist() for c in columns]
            buckets = batch.column("bucket").to_pylist()
            for i in range(batch.num_rows):
                (n1, c1, d1, z1, s1, b1), (n2, c2, d2, z2, s2, b2) = (side(c, o[i], o[i + 1]) for c, o in zip(columns, spans))
                first, second = [], []
                for k in range(len(n1)):
                    near = (c2 != c1[k]) & (np.minimum(z2, z1[k]) >= (1 - slack) * np.maximum(z2, z1[k]))
                    for mine, theirs in zip(d1, d2):
                        near &= ~(np.abs(theirs - mine[k]) > slack)
                    near = np.flatnonzero(near)
                    near = near[b1[k][(b2[near] == b1[k]).argmax(axis=1)] == buckets[i]]
                    near = near[(s2[near] == s1[k]).mean(axis=1) >= least]
                    first += [n1[k]] * len(near)
                    second += n2[near].tolist()
                if first:
                    yield pa.RecordBatch.from_arrays([pa.array(first, pa.binary()), pa.array(second, pa.binary())], schema=schema)

    return run


def _ordered(a: Column | str, b: Column | str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _likely(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    sides = [nodes.select(F.col("node").alias(s), F.col("sketch").alias(f"sketch_{s}")) for s in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").mapInArrow(_agree(_least_agreement(percent)), "a binary, b binary")


def _measured(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``shared``, the size of the intersection of both full sets, and ``total``, that of their union."""
    sides = [sets.select(F.col("node").alias(s), F.col("shingles").alias(f"set_{s}")) for s in "ab"]
    return (
        pairs.join(sides[0], "a").join(sides[1], "b")
        .select("a", "b", F.size(F.array_intersect("set_a", "set_b")).cast("long").alias("shared"),
                (F.size("set_a") + F.size("set_b")).cast("long").alias("total"))
        .withColumn("total", F.col("total") - F.col("shared"))
    )


def _with_largest(members: DataFrame) -> DataFrame:
    """The members of buckets that hold several components, with the largest of these (``main``) and its size (``n_main``)."""
    largest = (
        members.groupBy("bucket", "component").agg(F.count("*").alias("size")).groupBy("bucket")
        .agg(F.max(F.struct("size", "component")).alias("top"), F.count("*").alias("parts")).where("parts > 1")
        .select("bucket", F.col("top.component").alias("main"), F.col("top.size").alias("n_main"))
    )
    return members.join(largest, "bucket")


def _facing(members: DataFrame, columns: list[str]) -> DataFrame:
    """Pairs of blocks (``left``, ``right``) that bring together all members of a bucket in different components.

    The left block is always outside the bucket's largest component, so a bucket whose members are
    nearly all linked takes about as many comparisons as it has members.
    """
    outside = F.col("component") != F.col("main")
    crowd = F.when(outside, F.col("members") - F.col("n_main")).otherwise(F.col("n_main"))
    blocks = stage(
        members.groupBy("bucket", outside.alias("outside"), F.pmod(F.xxhash64("node"), F.ceil(crowd / BLOCK)).alias("block"))
        .agg(F.collect_list(F.struct(*columns)).alias("rows")), "blocks")
    seeking = blocks.where("outside").select("bucket", F.col("block").alias("first"), F.col("rows").alias("left"))
    return (
        seeking.join(blocks.select("bucket", "outside", "block", F.col("rows").alias("right")), "bucket")
        .where("not outside or first <= block").select("bucket", "left", "right")
    )


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) that chains of near-duplicate links connect.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (distinct shingles
    of ``width`` words, A-Z taken as a-z), ``component_id`` (the smallest
    ``doc_id`` of the group) and ``kept`` (whether this row has that id).

    A null text counts as empty; texts without words have no shingles and form
    groups of their own.  Rows with equal sets always share a group.  Repeated
    rows share their ``doc_id`` and so the decision.  A null ``doc_id`` is
    never the smallest; a group of such rows only has a null ``component_id``
    and keeps all of them.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = stage(docs.mapInArrow(
        _signatures(width, band_count(percent)), "doc_id long, n_shingles long, node binary, bands array<long>, sketch binary"), "signatures")
    nodes = stage(
        rows.where("node is not null").groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"),
             F.first("n_shingles").alias("n_shingles")), "nodes")

    members = nodes.select("node", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.count("*").alias("members"), F.min("node").alias("centre")).where("members > 1")
    members = stage(members.join(buckets, "bucket"), "buckets")

    stars = members.where("node != centre").select(*_ordered("node", "centre")).distinct()
    likely = stage(_likely(stars, nodes, percent), "likely")

    inside = members.select("node").distinct().join(nodes, "node").select("doc_id").distinct()
    sets = stage(
        docs.join(inside.withColumnRenamed("doc_id", "id"), F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
        .mapInArrow(_full_sets(width), "node binary, shingles array<long>")
        .groupBy("node").agg(F.first("shingles").alias("shingles")), "sets")

    linked = F.col("shared") * 100 >= F.col("total") * percent
    found = stage(_measured(likely, sets), "measured")
    links = found.where(linked).select("a", "b")
    ends = links.select(F.col("a").alias("node")).unionByName(links.select(F.col("b").alias("node")))
    degrees = ends.groupBy("node").count()
    hubs = (
        members.join(degrees, "node").groupBy("bucket")
        .agg(F.max(F.struct("count", "node")).alias("top")).select("bucket", F.col("top.node").alias("hub"))
    )
    members = stage(members.join(hubs, "bucket", "left").select(
        "bucket", "node", "members", "centre", F.coalesce("hub", "centre").alias("hub")), "hubs")
    spokes = members.where("node != hub").select(*_ordered("node", "hub")).distinct()
    more = _likely(spokes.join(likely, ["a", "b"], "left_anti"), nodes, percent)
    found = stage(found.unionByName(_measured(more, sets)), "measured")
    links = found.where(linked).select("a", "b")
    groups = stage(connected_components(links), "groups")

    members = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    far = found.select("a", "b", (1 - F.col("shared") / F.col("total")).alias("far"))
    apart = _with_largest(members).join(nodes.select("node", "sketch", "n_shingles", "bands"), "node")
    for end in ("centre", "hub"):
        apart = (
            apart.withColumns({"a": F.least("node", end), "b": F.greatest("node", end)}).join(far, ["a", "b"], "left")
            .withColumn(f"from_{end}", F.when(F.col("node") == F.col(end), 0.0).otherwise(F.coalesce("far", F.lit(float("nan")))))
            .drop("a", "b", "far")
        )
    facing = _facing(apart, ["node", "component", "from_centre", "from_hub", "n_shingles", "sketch", "bands"])
    rest = (
        facing
        .mapInArrow(_between_parts(_least_agreement(percent), 1 - percent / 100 + 1e-9), "a binary, b binary")
        .select(*_ordered("a", "b")).distinct().join(found, ["a", "b"], "left_anti")
    )
    rest = _measured(stage(rest, "likely"), sets).where(linked).select("a", "b")
    inner = groups.where("node != component").select(F.col("node").alias("a"), F.col("component").alias("b"))
    groups = connected_components(inner.unionByName(rest))

    labelled = nodes.select("node", "doc_id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    ids = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    names = labelled.join(ids, "component").select("node", "component_id")
    return (
        rows.select("doc_id", "n_shingles", "node").join(names, "node", "left")
        .select("doc_id", "n_shingles",
                F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: three-word shingles, similarity of 85 % or more."""
    return near_duplicate_groups(load(spark, folder, "documents"), width=3, percent=85)

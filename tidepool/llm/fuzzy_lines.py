"""Near-equal lines across documents, of which one per group is kept.

A line is the set of its character shingles.  The hashes of the set that follow
several fixed points are its signature; lines that agree in a band of it
meet in a bucket.  Candidates are confirmed by the exact Jaccard similarity of
their shingle sets and joined by distributed union-find.

Texts are by far the largest part of the data, so they travel late and seldom:
pairs are first sifted by brief signatures, each line is first compared only
with its likeliest partner, and later only with lines it isn't yet grouped with.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.components import connected_components
from tidepool.llm.words import U64, flat_text, mix, parts, ragged
from tidepool.session import stage
from tidepool.sources.tables import load

#: Characters of a shingle.  One changed letter alters this many, so longer ones would part short lines that hardly differ.
SHINGLE = 5
#: With 4 coordinates in a band, few lines meet that are hardly similar; with 17 bands, a pair at the limit is missed about once in 8,000 times.
BANDS, ROWS = 17, 4
#: Least similarity of linked lines.
PERCENT = 80
#: Coordinates of a brief signature, and in how many of them likely pairs agree; a pair at the limit has fewer once in 20,000 times.
COORDINATES, AGREEMENT = 30, 15
#: 64-bit words in which the parities of a set are kept.
PARITIES = [f"p{i}" for i in range(4)]
#: What likely pairs are told by.
BRIEF = ["n", "x", "y", *PARITIES]
#: Lines compared with one partner in the same task.
CROWD = 4096
#: Where each coordinate begins to look for a hash.
POINTS = np.arange(BANDS * ROWS, dtype=np.uint64) * U64(2**64 // (BANDS * ROWS))
#: Odd factors of the characters of a shingle.
FACTORS = mix(np.arange(1, SHINGLE + 1, dtype=np.uint64)) | U64(1)


def document_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, line_no, line`` of every line with a visible character; A-Z and other capitals as small letters."""
    lines = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(F.split(F.lower(F.col("text").cast("string")), "\n")).alias("line_no", "line"))
    return lines.where("line rlike '[^\\\\x20\\\\x09-\\\\x0D]'")


def _keyed(lines: DataFrame) -> DataFrame:
    """Add a 128-bit key of the line, in two halves."""
    return lines.withColumns({"k1": F.xxhash64("line"), "k2": F.xxhash64(F.lit(1), "line")})


def _characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each character of UTF-8 text begins, and a positive number for it."""
    edges = np.flatnonzero((data & 0xC0) != 0x80)
    codes = data[edges].astype(np.uint64)
    if len(edges) < len(data):
        lengths = np.diff(np.append(edges, len(data)))
        for i in range(1, 4):
            longer = np.flatnonzero(lengths > i)
            codes[longer] = codes[longer] << U64(8) | data[edges[longer] + i]
    return edges, codes + U64(1)


def _shingles(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all character shingles of non-empty lines, and how many each line has; a shorter line is one shingle."""
    data, offsets = flat_text(lines)
    edges, codes = _characters(data)
    rows = np.searchsorted(edges, offsets)
    lengths = np.diff(rows)
    counts = np.maximum(lengths - SHINGLE + 1, 1)
    codes = np.append(codes, np.zeros(SHINGLE, np.uint64))
    hashes = codes[: len(edges)] * FACTORS[0]
    for i in range(1, SHINGLE):
        hashes += codes[i : i + len(edges)] * FACTORS[i]
    short = np.flatnonzero(lengths < SHINGLE)
    for i in range(1, SHINGLE):
        beyond = rows[short[lengths[short] <= i]]
        hashes[beyond] -= codes[beyond + i] * FACTORS[i]
    return mix(hashes[ragged(rows[:-1], counts)]), counts


def _sets(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each line, sorted, and how many there are; the row's number stands in the top bits."""
    bits = U64(64 - len(counts).bit_length())
    marked = np.repeat(np.arange(len(counts), dtype=np.uint64) << bits, counts) | (hashes >> (U64(64) - bits))
    marked.sort()
    marked = marked[np.append(True, marked[1:] != marked[:-1])]
    return marked, np.bincount((marked >> bits).astype(np.int64), minlength=len(counts))


def _parities(marked: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Deal the shingles of each set from ``_sets`` to bits, which tell whether they got an odd number.

    A shingle of only one of two sets changes one bit, so the sets differ in
    at least as many shingles as their parities in bits.
    """
    width = 64 * len(PARITIES)
    bits = U64(64 - len(sizes).bit_length())
    # The row's number and the top bits of the hash make the bit's place.
    places = (marked >> (bits - U64(width.bit_length() - 1))).astype(np.int64)
    odd = (np.bincount(places, minlength=width * len(sizes)) & 1).astype(np.uint8)
    return list(np.packbits(odd).view(np.int64).reshape(-1, len(PARITIES)).T)


def _signature(marked: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each set from ``_sets`` its first hash from each of the ``POINTS`` on, beginning again after the last.

    Two sets have the same one as often as their Jaccard similarity says.
    """
    row_bits, ends = U64(len(sizes).bit_length()), np.cumsum(sizes)
    wanted = (np.arange(len(sizes), dtype=np.uint64) << (U64(64) - row_bits))[:, None] | (POINTS >> row_bits)
    found = np.searchsorted(marked, wanted.reshape(-1)).reshape(wanted.shape)
    found = np.where(found == ends[:, None], (ends - sizes)[:, None], found)
    return marked[found] << row_bits >> U64(32)


_SKETCH = "doc_id long, line_no int, k1 long, k2 long, n long, x long, y long, " + "".join(f"{p} long, " for p in PARITIES) + "bands array<int>"


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each line by the size and parities of its set, its bands, and four bits of each coordinate in two integers."""
    for batch in batches:
        for part in parts(batch, "line", 1 << 18):
            marked, sizes = _sets(*_shingles(part.column("line")))
            signature = _signature(marked, sizes)
            bands = np.zeros((len(sizes), BANDS), np.uint64)
            for row in range(ROWS):
                bands = mix(bands * U64(31) + signature[:, row::ROWS] + U64(1))
            nibbles = (signature[:, : 2 * COORDINATES : 2] & U64(15)) << np.tile(np.arange(0, 60, 4, dtype=np.uint64), 2)
            x, y = (nibbles[:, half].sum(axis=1, dtype=np.uint64).view(np.int64) for half in (slice(15), slice(15, 30)))
            ends = pa.array(np.arange(0, bands.size + 1, BANDS, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("doc_id", "line_no", "k1", "k2")), pa.array(sizes), pa.array(x), pa.array(y),
                 *map(pa.array, _parities(marked, sizes)), pa.ListArray.from_arrays(ends, pa.array(bands.reshape(-1).astype(np.uint32).view(np.int32)))],
                names=["doc_id", "line_no", "k1", "k2", "n", "x", "y", *PARITIES, "bands"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of similar lines.  Rows are sorted by ``b`` and ``part``, and the line ``b`` itself comes before its partners."""
    hub = None
    for batch in batches:
        for part in parts(batch, "line"):
            own = part.column("a").to_numpy() == part.column("b").to_numpy()
            lines = part.column("line")
            if not own[0]:
                lines, own = pa.concat_arrays([hub, lines]), np.append(True, own)
            hashes, counts = _shingles(lines)
            marked, sizes = _sets(hashes, counts)
            bits = U64(64 - len(counts).bit_length())
            rows, values = (marked >> bits).astype(np.int64), marked & ((U64(1) << bits) - U64(1))
            leader = np.maximum.accumulate(np.where(own, np.arange(len(own)), 0))
            # A shingle is shared if the line's leader has it too.
            wanted = (leader[rows].astype(np.uint64) << bits) | values
            found = marked[np.minimum(np.searchsorted(marked, wanted), len(marked) - 1)] == wanted
            shared = np.bincount(rows[found], minlength=len(sizes))
            similar = (shared * (100 + PERCENT) >= (sizes + sizes[leader]) * PERCENT) & ~own
            hub = lines.slice(int(leader[-1]), 1)
            yield part.select(["a", "b"]).filter(pa.array(similar[len(own) - part.num_rows:]))


def _confirmed(pairs: DataFrame, nodes: DataFrame, lines: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose shingle sets are similar enough.

    The text of ``b`` is sent once for up to ``CROWD`` partners, not once for each.
    """
    crowds = pairs.groupBy("b").agg(F.ceil(F.count("*") / CROWD).alias("parts"))
    pairs = pairs.join(crowds, "b").select("a", "b", F.pmod(F.xxhash64("a"), "parts").alias("part"))
    wanted = pairs.unionByName(pairs.select(F.col("b").alias("a"), "b", "part").distinct())
    # Stored, so that Spark knows its size and needn't shuffle all texts for a few pairs.
    places = stage(nodes.select(F.col("node").alias("a"), "k1", "k2", "keep").join(wanted, "a"), "places")
    # Of equal lines only the first has its text sent on.
    texts = lines.join(places, ["k1", "k2"]).where(F.struct("doc_id", "line_no").eqNullSafe(F.col("keep")))
    texts = stage(texts.select("a", "b", "part", "line"), "texts")
    return (
        texts.repartition("b", "part").sortWithinPartitions("b", "part", F.col("a") != F.col("b"))
        .mapInArrow(_compare, "a long, b long")
    )


def _differences(left: Column, right: Column) -> Column:
    """In how many coordinates two brief signatures differ, which is never more than in the full ones."""
    bits = left.bitwiseXOR(right)
    bits = bits.bitwiseOR(F.shiftright(bits, 1))
    return F.bit_count(bits.bitwiseOR(F.shiftright(bits, 2)).bitwiseAND(0x111111111111111))


def _odd(line: Callable[[str], Column], other: Column | Mapping[str, Column]) -> Column:
    """In how many parities two sets differ, which is never more than the shingles that only one of them has."""
    return reduce(add, (F.bit_count(line(p).bitwiseXOR(other[p])) for p in PARITIES))


def _likely(line: Callable[[str], Column], other: Column | Mapping[str, Column]) -> Column:
    """Whether two sets can be similar by their parities and sizes, and agree in enough coordinates."""
    n, m = line("n"), other["n"]
    return ((F.least(m, n) * 100 >= F.greatest(m, n) * PERCENT)
            & (_odd(line, other) * (100 + PERCENT) <= (n + m) * (100 - PERCENT))
            & (_differences(other["x"], line("x")) + _differences(other["y"], line("y")) <= COORDINATES - AGREEMENT))


def _stars(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Likely pairs ``a, b`` of each member and the first or last one of its bucket, and in how many coordinates they differ."""
    brief = nodes.select("node", F.struct(*BRIEF).alias("brief"))
    # Dealt by member, so that a pair found in several buckets becomes one without another shuffle.
    pairs = members.select(F.col("node").alias("a"), "first", "last").repartition("a")
    # The last member looks for the first one, so the first needn't look for the last.
    pairs = pairs.select("a", F.explode(F.array("first", F.when(F.col("a") != F.col("first"), F.col("last")))).alias("b")).where("a != b").distinct()
    for side in "ab":
        pairs = pairs.join(brief.select(F.col("node").alias(side), F.col("brief").alias(f"brief_{side}")), side)
    a, b = F.col("brief_a"), F.col("brief_b")
    return pairs.where(_likely(a.getField, b)).select(
        "a", "b", (_differences(a["x"], b["x"]) + _differences(a["y"], b["y"])).alias("apart"))


def _between_parts(members: DataFrame, groups: DataFrame, nodes: DataFrame) -> DataFrame:
    """Likely pairs of a bucket's members that lie in different components.

    One of the two is always outside the bucket's largest component, so only
    such members look for partners.
    """
    members = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    main = (
        members.groupBy("bucket", "component").count().groupBy("bucket")
        .agg(F.max(F.struct("count", "component")).alias("top"), F.count("*").alias("parts"))
        .where("parts > 1").select("bucket", F.col("top.component").alias("main"))
    )
    members = stage(members.join(main, "bucket").join(nodes.select("node", *BRIEF), "node"), "apart")
    seeking = members.where("component != main")
    others = members.select("bucket", *(F.col(c).alias(f"other_{c}") for c in ("node", "component", *BRIEF)))
    # Two members that both look for partners meet once.
    once = F.col("other_component").eqNullSafe(F.col("main")) | (F.col("node") < F.col("other_node"))
    apart = F.col("component") != F.col("other_component")
    pairs = seeking.join(others, "bucket").where(apart & once & _likely(F.col, {c: F.col(f"other_{c}") for c in BRIEF}))
    return pairs.select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")).distinct()


def fuzzy_line_groups(docs: DataFrame) -> DataFrame:
    """Group the lines of ``docs`` (``doc_id``, ``text``) that chains of near-equal lines connect.

    Returns one row per line that has a visible character: ``doc_id``,
    ``line_no`` (from 0), ``keep_doc_id`` and ``keep_line_no`` (the first line of
    the group by ``doc_id``, then position), and ``kept``.

    Lines are compared without regard to case; a line shorter than a shingle
    only equals itself.  Null and empty texts have no lines.  Repeated rows
    share their decisions.  A null ``doc_id`` comes before all others.
    """
    lines = _keyed(document_lines(docs))
    sketched = lines.select("doc_id", "line_no", "k1", "k2", "line").mapInArrow(_sketch, _SKETCH)
    nodes = sketched.groupBy("k1", "k2").agg(F.min(F.struct("doc_id", "line_no")).alias("keep"), *(F.first(c).alias(c) for c in (*BRIEF, "bands")))
    nodes = stage(nodes.withColumn("node", F.monotonically_increasing_id()), "lines")
    members = nodes.select("node", F.posexplode("bands").alias("band", "hash"))
    members = members.select("node", (F.shiftleft(F.col("band").cast("long"), 32) + F.col("hash")).alias("bucket")).repartition("bucket")
    buckets = members.groupBy("bucket").agg(F.count("*").alias("members"), F.min("node").alias("first"), F.max("node").alias("last")).where("members > 1")
    members = stage(members.join(buckets, "bucket"), "buckets")

    stars = stage(_stars(members, nodes), "stars")
    nearest = stars.groupBy("a").agg(F.min_by("b", F.struct("apart", "b")).alias("b"))
    links = stage(_confirmed(nearest, nodes, lines), "links")
    groups = stage(connected_components(links), "groups")

    # Stars have compared the first and the last member of a bucket with all others.
    middle = members.where("members > 3 and node != first and node != last").select("bucket", "node")
    rest = stars.select("a", "b").join(nearest, ["a", "b"], "left_anti")
    for side in "ab":
        rest = rest.join(groups.select(F.col("node").alias(side), F.col("component").alias(f"group_{side}")), side, "left")
    rest = rest.where("not (group_a <=> group_b) or group_a is null").select("a", "b")
    rest = stage(rest.unionByName(_between_parts(middle, groups, nodes)).distinct(), "rest")
    groups = connected_components(links.unionByName(_confirmed(rest, nodes, lines)))

    grouped = stage(nodes.select("k1", "k2", "node", "keep").join(groups, "node", "left").select("k1", "k2", "component", "keep"), "firsts")
    shared = grouped.where("component is not null").groupBy("component").agg(F.min("keep").alias("first"))
    kept = grouped.join(shared, "component", "left").select("k1", "k2", F.coalesce("first", "keep").alias("keep"))
    named = lines.select("doc_id", "line_no", "k1", "k2")
    return (
        named.join(kept, ["k1", "k2"])
        .select("doc_id", "line_no", F.col("keep.doc_id").alias("keep_doc_id"), F.col("keep.line_no").alias("keep_line_no"),
                F.struct("doc_id", "line_no").eqNullSafe(F.col("keep")).alias("kept"))
    )


def document_fuzzy_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-equal lines in all ``documents``."""
    return fuzzy_line_groups(load(spark, folder, "documents"))

"""Exact duplicates by content-defined chunk recipes.

A document is cut where a rolling hash of its last 32 bytes meets a condition,
so equal passages are cut alike wherever they stand.  Chunks are deduplicated
to identifiers, and documents are compared by their ordered lists of
identifiers (recipes).  Texts are read once, inside the scan; only digests and
identifiers are shuffled, however long the documents are.

An identifier is the 56-bit prefix of the chunk's SHA-256 digest and a rank.  It
is verified against the whole digest: where several digests share a prefix, each
gets a rank of its own, so equal identifiers always mean equal chunks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, StructType

from tidepool.llm.words import mix, parts
from tidepool.session import stage
from tidepool.sources.tables import load

GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
CUT_BITS = 12
LEAST, MOST = 1 << 10, 1 << 15
_TO_LOWER = np.arange(256, dtype=np.uint8)
_TO_LOWER[65:91] += 32


def chunk_ends(data: np.ndarray) -> list[int]:
    """Where the chunks of ``data`` end: 1 KB to 32 KB apart, at about 5 KB on average.

    A position qualifies when the top 12 bits of the rolling hash are zero.  The
    hash of the last 32 bytes is built by doubling: windows of 1, 2, 4, 8 and 16.
    """
    size = len(data)
    if size <= LEAST:
        return [size] if size else []
    rolling = GEAR[data]
    for width in (1, 2, 4, 8, 16):
        rolling[width:] += rolling[:-width] << np.uint32(width)
    marks = np.flatnonzero(rolling < np.uint32(1 << (32 - CUT_BITS))) + 1
    ends, last = [], 0
    while size - last > LEAST:
        k = np.searchsorted(marks, last + LEAST)
        end = min(int(marks[k]) if k < len(marks) else size, last + MOST, size)
        ends.append(end)
        last = end
    if last < size:
        ends.append(size)
    return ends

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _read_recipes(schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text"):
                whole, chunks = [], []
                for text in part.column("text"):
                    data = _TO_LOWER[np.frombuffer(text.as_py().encode(), np.uint8)]
                    whole.append(hashlib.sha256(data).hexdigest())
                    ends = chunk_ends(data)
                    chunks.append([hashlib.sha256(data[a:b]).digest() for a, b in zip([0, *ends], ends)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array(whole, pa.string()), pa.array(chunks, pa.list_(pa.binary()))], schema=schema)

    return run


def recipes(docs: DataFrame, row: Column) -> DataFrame:
    """``row``, ``text_sha256`` and ``digests`` for each row of ``docs``.

    ``row`` is any expression to carry along.  ``text_sha256`` is the digest of
    the text with A-Z as a-z, ``digests`` are those of its chunks in order.  A
    null text counts as empty and has no chunks.
    """
    source = docs.select(row.alias("row"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    schema = StructType([source.schema["row"]]).add("text_sha256", "string").add("digests", ArrayType(BinaryType()))
    return source.mapInArrow(_read_recipes(to_arrow_schema(schema)), schema)


def chunk_identifiers(digests: DataFrame) -> DataFrame:
    """One row per distinct chunk ``digest`` with its verified ``chunk_id`` (prefix, rank among equal prefixes)."""
    distinct = digests.select("digest").distinct().withColumn("prefix", F.conv(F.hex(F.substring("digest", 1, 7)), 16, 10).cast("long"))
    rank = F.row_number().over(Window.partitionBy("prefix").orderBy("digest")) - 1
    return distinct.select("digest", (F.col("prefix") * 128 + rank).alias("chunk_id"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Find the rows of ``docs`` (``doc_id``, ``text``) whose texts are equal, A-Z taken as a-z.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest
    ``doc_id`` with this text), ``group_size`` (rows with this text), ``kept``
    and ``text_sha256``.

    Null and empty texts are equal.  Repeated rows share their ``doc_id`` and so
    the decision; each counts in ``group_size``.  A null ``doc_id`` is never the
    largest; a group of such rows only has a null ``keep_id`` and keeps them
    all.  Other columns are ignored.
    """
    rows = recipes(docs, F.col("doc_id").cast("long"))
    rows = stage(rows.select(F.monotonically_increasing_id().alias("at"), F.col("row").alias("doc_id"), "text_sha256", "digests"), "recipes")
    places = rows.select("at", F.posexplode("digests").alias("place", "digest"))
    lists = (
        places.join(chunk_identifiers(places), "digest")
        .groupBy("at").agg(F.sort_array(F.collect_list(F.struct("place", "chunk_id"))).alias("chunks"))
        .select("at", F.col("chunks.chunk_id").alias("recipe"))
    )
    known = stage(
        rows.drop("digests").join(lists, "at", "left")
        .withColumn("recipe", F.coalesce("recipe", F.array().cast("array<long>"))), "identified")
    groups = known.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return known.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without exact duplicates; all columns stay as they are.

    Of rows with equal texts (A-Z taken as a-z, null as empty) the one with the
    largest ``doc_id`` stays; of repeated rows with that id, or of rows without any, one.

    Recipes decide, and only ids and digests of rows that must go are joined back to the
    texts.  ``docs`` is read more than once, so it should be a table, not a long plan.
    """
    def named(df: DataFrame) -> Column:
        return F.struct(df["doc_id"].cast("long"), F.sha2(F.translate(F.coalesce(df["text"].cast("string"), F.lit("")), _CAPITALS, _CAPITALS.lower()), 256))

    rows = exact_duplicates(docs).groupBy(F.struct("doc_id", "text_sha256").alias("name")).agg(F.first("kept").alias("kept"), F.count("*").alias("copies"))
    rows = stage(rows.where("not kept or copies > 1"), "dropped")
    single = docs.join(rows, named(docs).eqNullSafe(rows["name"]), "left_anti")
    repeated = rows.where("kept")
    if repeated.isEmpty():
        return single
    copies = docs.select(F.struct(*docs.columns).alias("row"), named(docs).alias("own")).join(repeated, F.col("own").eqNullSafe(F.col("name")))
    return single.unionByName(copies.groupBy("own").agg(F.first("row").alias("row")).select("row.*"))


def document_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates of ``documents``; the row with the largest ``doc_id`` stays."""
    return exact_duplicates(load(spark, folder, "documents"))

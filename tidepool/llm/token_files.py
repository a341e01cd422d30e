"""Flat token files and the documents in them.

A token file is nothing but token ids, one after the other, each document closed
by a separator id.  It has no index.  To find the documents, files are read in
blocks, each block is searched for separators at once, and a prefix scan over
the blocks of a file tells every block where the document that it continues
began and how many came before.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.packing import WORD_TOKENIZER, encode_words, tokenizer_file
from tidepool.llm.words import parts
from tidepool.session import new_work_dir, stage
from tidepool.sources.tables import load

SEPARATOR = 49407  # <|endoftext|> of the word tokenizer
BLOCK_TOKENS = 1 << 21


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path on shared storage, and the path in it."""
    parsed = urlparse(path)
    return (fs.LocalFileSystem(), parsed.path) if parsed.scheme in ("", "file") else fs.FileSystem.from_uri(path)


def _write(folder: str, tokenizer: str, separator: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        name = f"tokens-{TaskContext.get().partitionId():06d}.bin"
        attempt, row = f"{root}/_{uuid.uuid4().hex}", 0
        with store.open_output_stream(attempt) as out:
            for batch in batches:
                for part in parts(batch, "text"):
                    ids, rows = encode_words(part.column("text"), tokenizer)
                    out.write(np.insert(ids, rows[1:], separator).astype("<u2").tobytes())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * part.num_rows), pa.array(np.arange(row, row + part.num_rows)), part.column("doc_id")],
                        ["file", "ordinal", "doc_id"])
                    row += part.num_rows
        store.move(attempt, f"{root}/{name}")  # a repeated task puts the same content in its place

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, separator: int = SEPARATOR) -> DataFrame:
    """Write the ids of all ``docs`` (``doc_id``, ``text``) to files of unsigned 16-bit integers in ``folder``.

    One file per task, on storage that all executors share.  A null or empty
    text is a separator only.  Returns ``file, ordinal, doc_id``: which document
    is the how-manieth of which file.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return stage(rows.mapInArrow(_write(folder, tokenizer or tokenizer_file(WORD_TOKENIZER), separator), "file string, ordinal long, doc_id long"), "ordinals")


def _scan(separator: int, width: int, block: int):
    schema = pa.schema([("path", pa.string()), ("block", pa.int64()), ("found", pa.int64()), ("last", pa.int64()), ("ends", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, number in zip(batch.column("path").to_pylist(), batch.column("block").to_pylist()):
                store, name = _store(path)
                with store.open_input_file(name) as file:
                    raw = file.read_at(block * width, number * block * width)
                tokens = np.frombuffer(raw, f"<u{width}", count=len(raw) // width)
                ends = np.flatnonzero(tokens == separator) + number * block
                yield pa.RecordBatch.from_arrays([
                    pa.array([path]), pa.array([number], pa.int64()), pa.array([len(ends)], pa.int64()),
                    pa.array([int(ends[-1]) if len(ends) else None], pa.int64()), pa.array([ends], pa.list_(pa.int64()))], schema=schema)

    return run


def count_document_tokens(spark: SparkSession, folder: str, separator: int = SEPARATOR, width: int = 2, block: int = BLOCK_TOKENS) -> DataFrame:
    """Find the documents of all ``*.bin`` files in ``folder``, ids of ``width`` bytes each.

    Returns ``file``, ``ordinal`` (from 0 in each file), ``start`` (position of the
    first token), ``n_tokens`` (without the separator) and ``closed``: false for
    tokens after a file's last separator.  Empty files have no documents.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.bin").load(folder).select("path", "length").where(F.col("length") >= width)
    blocks = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("length") / width - 1) / block))).alias("block"))
    found = stage(
        blocks.repartition("path", "block").mapInArrow(_scan(separator, width, block), "path string, block long, found long, last long, ends array<long>"), "separators")
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select(
        "path", "block", F.coalesce(F.sum("found").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("previous"))
    ends = F.col("ends")
    closed = (
        found.where("found > 0").join(carried, ["path", "block"])
        .withColumn("starts", F.concat(F.array(F.col("previous")), F.slice(ends, 1, F.size(ends) - 1)))
        .select("path", "before", F.posexplode(F.arrays_zip("starts", "ends")).alias("place", "span"))
        .select("path", (F.col("before") + F.col("place")).alias("ordinal"), (F.col("span.starts") + 1).alias("start"),
                (F.col("span.ends") - F.col("span.starts") - 1).alias("n_tokens"), F.lit(True).alias("closed"))
    )
    totals = found.groupBy("path").agg(F.sum("found").alias("ordinal"), (F.coalesce(F.max("last"), F.lit(-1)) + 1).alias("start"))
    rest = (
        files.join(totals, "path").withColumn("n_tokens", F.floor(F.col("length") / width) - F.col("start"))
        .where("n_tokens > 0").select("path", "ordinal", "start", "n_tokens", F.lit(False).alias("closed"))
    )
    return closed.unionByName(rest).select(F.substring_index("path", "/", -1).alias("file"), "ordinal", "start", "n_tokens", "closed")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Write all ``documents`` to flat token files and count each document's tokens from the files alone."""
    target = new_work_dir(spark, "tokens")
    ordinals = write_token_files(load(spark, folder, "documents"), target)
    return count_document_tokens(spark, target).join(ordinals, ["file", "ordinal"]).select("doc_id", "file", "ordinal", "start", "n_tokens")

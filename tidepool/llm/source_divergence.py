"""How far the word use of each source departs from the others and from its language.

Texts are factored into chunks, the runs between white space.  A chunk's terms (runs
of ASCII letters and of characters above ASCII, A-Z as a-z) don't depend on where it stands, so documents are
counted by chunk, each distinct chunk of a language is cut into terms once, and the
terms are joined back to the counts.

A language keeps the terms that occur in at least three of its documents.  Chunks
carry how many documents hold them and two of these documents, the first and the
last.  (A chunk's code is a 64-bit hash of it and its language.)  That settles every term: either one of its chunks is in three documents or
more, or the documents named by its chunks are all there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.words import flat_text, parts, ragged, span_hashes, word_spans
from tidepool.session import stage
from tidepool.sources.tables import load

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
LEAST_DOCUMENTS = 3
SCALE = 1_000_000_000
TOP_TERMS = 200
_PART = 4 << 20
_HELD = 1 << 21


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins in sorted, parallel arrays."""
    new = np.ones(len(keys[0]), bool)
    if len(new):
        new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return np.flatnonzero(new)


def _chunk_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language: each chunk, its code, the number of documents that hold it, and the first and last of them."""
    number = TaskContext.get().partitionId() << 36
    for batch in batches:
        for part in parts(batch, "text", _PART):
            data, offsets = flat_text(part.column("text"))
            starts, ends = word_spans(data, offsets)
            row = np.searchsorted(offsets, starts, side="right") - 1
            codes = span_hashes(data, starts, ends) ^ part.column("language").to_numpy().view(np.uint64)[row]
            order = np.lexsort((row, codes))
            once = order[_runs(codes[order], row[order])]
            first = _runs(codes[once])
            last = np.append(first[1:], len(once)) - 1
            at = once[first]
            lengths = (ends - starts)[at]
            text = data[ragged(starts[at], lengths)]
            text = np.where((text >= 65) & (text <= 90), text + 32, text).astype(np.uint8)
            borders = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                part.column("lang").take(pa.array(row[at])), pa.array(codes[at].view(np.int64)),
                pa.StringArray.from_buffers(len(at), pa.py_buffer(borders), pa.py_buffer(text)),
                pa.array(last - first + 1), pa.array(number + row[at]), pa.array(number + row[once[last]]),
            ], ["lang", "code", "chunk", "documents", "first", "last"])
            number += part.num_rows


def _chunk_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each chunk, given by its code, occurs in each group of documents."""
    held: list[tuple[np.ndarray, ...]] = []

    def merged() -> tuple[np.ndarray, ...]:
        codes, groups, counts = (np.concatenate(c) for c in zip(*held))
        order = np.lexsort((groups, codes))
        first = _runs(codes[order], groups[order])
        return codes[order][first], groups[order][first], np.add.reduceat(counts[order], first) if len(first) else counts

    def batch_of(codes: np.ndarray, groups: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(groups), pa.array(counts)], ["code", "group", "n"])

    for batch in batches:
        for part in parts(batch, "text"):
            data, offsets = flat_text(part.column("text"))
            starts, ends = word_spans(data, offsets)
            row = np.searchsorted(offsets, starts, side="right") - 1
            codes = span_hashes(data, starts, ends) ^ part.column("language").to_numpy().view(np.uint64)[row]
            held.append((codes, part.column("group").to_numpy()[row], np.ones(len(codes), np.int64)))
            if sum(len(h[0]) for h in held) > _HELD:
                held = [merged()]
                if len(held[0][0]) > _HELD // 2:
                    yield batch_of(*held.pop())
    if held:
        yield batch_of(*merged())


def kept_terms(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The terms that each language keeps (``lang``, ``term``), and those of each chunk (``code``, ``term``, a row for each occurrence).

    ``docs`` has ``text``, ``lang`` and ``language``, a hash of it.
    """
    chunks = (
        docs.select("text", "lang", "language")
        .mapInArrow(_chunk_documents, "lang string, code long, chunk string, documents long, first long, last long")
        .groupBy("lang", "chunk").agg(F.first("code").alias("code"), F.sum("documents").alias("documents"), F.min("first").alias("first"), F.max("last").alias("last")))
    terms = stage(chunks.select("lang", "code", "documents", "first", "last", F.explode(F.regexp_extract_all("chunk", F.lit(TERM), F.lit(0))).alias("term")), "chunk-terms")
    named = F.when(F.col("documents") < LEAST_DOCUMENTS, F.array("first", "last")).otherwise(F.array("first"))
    kept = stage(
        terms.select("lang", "term", "documents", F.explode(named).alias("document"))
        .groupBy("lang", "term").agg(F.max("documents").alias("most"), F.count_distinct("document").alias("named"))
        .where((F.col("most") >= LEAST_DOCUMENTS) | (F.col("named") >= LEAST_DOCUMENTS)).select("lang", "term"), "kept-terms")
    return kept, terms.join(kept, ["lang", "term"]).select("code", "term")


def share(n: str, total: str, terms: str) -> Column:
    """The smoothed share of a term in ``SCALE`` parts, rounded down, plus one."""
    return F.expr(f"1 + ({SCALE} * (cast({n} as decimal(20,0)) + 1)) div greatest({total} + {terms}, 1)")


def apart(p: Column, q: Column) -> Column:
    """The squared difference of two shares relative to the second, rounded down."""
    return F.call_function("div", (p - q) * (p - q), q)


def source_divergence(docs: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """Compare every source of ``docs`` (``text``, ``lang``, ``source``) with the others of its language, and with the language.

    Returns ``lang, source, part, item, value, rank``.  In part ``pair`` the item is
    another source and the value the divergence from it, summed over all terms that the language keeps.
    In part ``term`` the items are the ``top`` terms that the source uses more than its
    language does, by their share of the divergence from it.  Ranks begin at 1, the greatest value first,
    and equal values in the order of their items' UTF-8 bytes.

    A null text, language or source is read as empty.  Repeated rows are documents of their own.  A
    source without kept terms is compared all the same.  Values are exact integers.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source"))).withColumns(
        {"language": F.xxhash64("lang"), "group": F.xxhash64("lang", "source")})
    kept, chunks = kept_terms(docs)
    counts = docs.select("text", "language", "group").mapInArrow(_chunk_counts, "code long, group long, n long")
    uses = stage(counts.join(chunks, "code").groupBy("group", "term").agg(F.sum("n").alias("n")), "uses")
    groups = stage(
        docs.select("lang", "source", "group").distinct()
        .join(kept.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left")
        .join(uses.groupBy("group").agg(F.sum("n").alias("total")), "group", "left").na.fill(0, ["terms", "total"])
        .withColumns({"lang_total": F.sum("total").over(Window.partitionBy("lang")), "none": share("0", "total", "terms")}), "groups")
    terms = stage(
        uses.join(groups, "group").groupBy("lang", "term", "terms", "lang_total")
        .agg(F.sum("n").alias("lang_n"), F.collect_list(F.struct("source", "none", share("n", "total", "terms").alias("p"))).alias("uses"))
        .withColumn("q", share("lang_n", "lang_total", "terms")), "terms")

    # A pair's sum over all terms is that of two sources without any, corrected for the terms of
    # the first, those of the second, and those of both.
    p, q, p0, q0 = (F.col(c) for c in ("a.p", "b.p", "a.none", "b.none"))
    other = F.col("a.source") != F.col("b.source")
    each = groups.select("lang", "terms", F.struct("source", "none").alias("a"))
    pairs = each.join(groups.select("lang", F.struct("source", "none").alias("b")), "lang").where(other)
    levels = terms.select("lang", F.explode("uses").alias("a")).groupBy("lang", "a").agg(F.count("*").alias("times"))
    first = levels.join(groups.select("lang", F.struct("source", "none").alias("b")), "lang").where(other)
    second = levels.withColumnRenamed("a", "b").join(groups.select("lang", F.struct("source", "none").alias("a")), "lang").where(other)
    common = terms.select("lang", "uses", F.explode("uses").alias("a")).select("lang", "a", F.explode("uses").alias("b")).where(other)
    ends = ["lang", F.col("a.source").alias("source"), F.col("b.source").alias("item")]
    sums = (
        pairs.select(*ends, (F.col("terms") * apart(p0, q0)).alias("value"))
        .unionByName(first.select(*ends, (F.col("times") * (apart(p, q0) - apart(p0, q0))).alias("value")))
        .unionByName(second.select(*ends, (F.col("times") * (apart(p0, q) - apart(p0, q0))).alias("value")))
        .unionByName(common.select(*ends, (apart(p, q) - apart(p, q0) - apart(p0, q) + apart(p0, q0)).alias("value")))
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    telling = terms.select("lang", "term", "q", F.explode("uses").alias("use")).where("use.p > q").select(
        "lang", "use.source", F.col("term").alias("item"), apart(F.col("use.p"), F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (
        sums.withColumn("rank", rank).withColumn("part", F.lit("pair")).select(columns)
        .unionByName(telling.withColumn("rank", rank).where(F.col("rank") <= top).withColumn("part", F.lit("term")).select(columns)))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The divergence of all sources of ``documents``."""
    return source_divergence(load(spark, folder, "documents"))

"""Scoring texts with a probabilistic suffix tree and a word-frequency baseline.

The tree predicts one UTF-8 byte from the bytes before it.  Contexts are of
variable length, up to five bytes: a context is retained when its next-byte
distribution differs from that of its suffix by more than chance (the gain in
log-likelihood exceeds the description length of its counts).  Distributions are
smoothed towards the suffix's.  However rare a context is, it takes the test, so
the tree grows with the training texts.

A text is read as its words, A-Z as a-z, each closed by a space, then an end mark.
Counts come from every training text.  The tree is built by joins, from the
shortest contexts to the longest, and ends as a table with the probability of
each gram (a byte after five others) of the corpus.  The driver sees only a
bounded number of the most frequent grams and words; all others are joined on
the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.language import held_out
from tidepool.llm.words import flat_text, parts, span_hashes, word_spans
from tidepool.session import stage
from tidepool.sources.tables import load

DEPTH = 5
END, START = 10, 11  # line feed and vertical tab never occur inside a word
FREQUENT_WORDS = 1 << 19
FREQUENT_GRAMS = 1 << 20
PRIOR = 8.0
_MERGE = 1 << 20
_WINDOW = 1 << 17


def symbols(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray, pad: int) -> tuple[np.ndarray, np.ndarray]:
    """The byte stream of all rows and where each row's part begins.

    A row is ``pad`` start marks, its words, each closed by a space, and an end mark.
    """
    lengths = ends - starts
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1  # words touch only at the border of two rows, where both changes cancel out
    body = data[np.cumsum(inside[:-1], dtype=np.int8) > 0]
    body = np.where((body >= 65) & (body <= 90), body + 32, body).astype(np.uint8)
    closed = np.cumsum(lengths)
    words = np.searchsorted(starts, offsets)
    row_ends = np.concatenate([[0], closed])[words]
    size = len(body) + len(starts) + (len(offsets) - 1) * (pad + 1)
    out = np.full(size, 32, np.uint8)
    first = row_ends[:-1] + words[:-1] + np.arange(len(offsets) - 1) * (pad + 1)
    last = row_ends[1:] + words[1:] + np.arange(1, len(offsets)) * (pad + 1) - 1
    marks = np.zeros(size, bool)
    for k in range(pad):
        out[first + k] = START
        marks[first + k] = True
    out[last] = END
    marks[last] = True
    row_of_word = np.searchsorted(offsets, starts, side="right") - 1
    marks[closed + np.arange(len(starts)) + (row_of_word + 1) * pad + row_of_word] = True
    out[~marks] = body
    return out, first


def _tally(codes: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(codes) if counts is not None else None
    codes = np.sort(codes) if order is None else codes[order]
    new = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])) if len(codes) else np.zeros(0, np.int64)
    if counts is None:
        return codes[new], np.diff(np.append(new, len(codes)))
    return codes[new], np.add.reduceat(counts[order], new) if len(new) else counts[:0]


def grams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the stream with the ``DEPTH`` bytes before it, as one integer, and where each row begins.

    The low byte is the latest one.
    """
    stream, first = symbols(data, starts, ends, offsets, DEPTH)
    size = len(stream) - DEPTH
    codes = np.zeros(size, np.uint64)
    for k in range(DEPTH + 1):
        codes = (codes << np.uint64(8)) | stream[k : k + size]
    return codes[stream[DEPTH:] != START], first - DEPTH * np.arange(len(first))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of one task: grams (kind 0), word hashes (1) and rows (2); grams of held-out texts count as none."""
    found: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {0: [], 1: []}
    rows = 0

    def rows_of(kind: int) -> pa.RecordBatch:
        codes, counts = (np.concatenate(c) for c in zip(*found[kind]))
        codes, counts = _tally(codes, counts)
        found[kind] = []
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(codes), kind, np.int32)), pa.array(codes.view(np.int64)), pa.array(counts, pa.int64())],
            ["kind", "code", "n"])

    for batch in batches:
        for held_back in (False, True):
            chosen = batch.filter(pc.equal(batch.column("held_out"), held_back))
            for part in parts(chosen, "text"):
                data, offsets = flat_text(part.column("text"))
                starts, ends = word_spans(data, offsets)
                codes, counts = _tally(grams(data, starts, ends, offsets)[0])
                found[0].append((codes, counts * (not held_back)))
                if not held_back:
                    rows += part.num_rows
                    found[1].append(_tally(span_hashes(data, starts, ends)))
                for kind, held in found.items():
                    if sum(len(c) for c, _ in held) > _MERGE:
                        yield rows_of(kind)
    for kind, held in found.items():
        if held:
            yield rows_of(kind)
    yield pa.RecordBatch.from_arrays([pa.array([2], pa.int32()), pa.array([0], pa.int64()), pa.array([rows], pa.int64())], ["kind", "code", "n"])


def gram_chances(counts: DataFrame, total: int) -> DataFrame:
    """Add ``chance``, the log10 probability of the last byte after the others, to the ``code`` and ``n`` of all grams.

    ``total`` is the sum of ``n``.  A gram may have a count of 0.
    """
    def ending(code: str, size: int) -> Column:
        return F.col(code).bitwiseAND((1 << 8 * size) - 1)

    levels = F.explode(F.array(*(F.struct(F.lit(k).alias("k"), ending("code", k + 1).alias("gram")) for k in range(DEPTH + 1))))
    levels = stage(counts.select("n", levels.alias("level")).groupBy("level.k", "level.gram").agg(F.sum("n").alias("n")), "levels")
    found = levels.where("k = 0").select(
        "gram", "n", F.lit(total).cast("long").alias("seen"), ((F.col("n") + 0.5) / (total + 128)).alias("chance"))
    context = Window.partitionBy("context")
    for k in range(1, DEPTH + 1):
        shorter = found.select(F.col("gram").alias("suffix"), F.col("n").alias("n_suffix"), F.col("seen").alias("seen_suffix"), F.col("chance").alias("smooth"))
        ratio = F.col("n") * F.log(F.col("n") / F.col("n_suffix") * F.col("seen_suffix"))
        found = (
            levels.where(F.col("k") == k).select("gram", "n", F.shiftright("gram", 8).alias("context"), ending("gram", k).alias("suffix"))
            .join(shorter, "suffix")
            .withColumns({
                "seen": F.sum("n").over(context), "bytes": F.sum((F.col("n") > 0).cast("int")).over(context),
                "gain": F.sum(F.when(F.col("n") > 0, ratio)).over(context)})
            .withColumn("chance", F.when(
                F.col("gain") - F.col("seen") * F.log("seen") > 0.5 * np.log(max(total, 1)) * F.col("bytes"),
                (F.col("smooth") * PRIOR + F.col("n")) / (F.col("seen") + PRIOR)).otherwise(F.col("smooth")))
        )
    return found.select(F.col("gram").alias("code"), "n", F.log10("chance").alias("chance"))


class Lookup:
    """Values by integer code.  Each layer has one slot per hash; codes that lose theirs to a later one go to the next layer."""

    def __init__(self, codes: np.ndarray, values: np.ndarray):
        self.layers: list[tuple[np.uint64, np.uint64, np.ndarray, np.ndarray]] = []
        while len(codes):
            factor = np.uint64(pow(0x9E3779B97F4A7C15, len(self.layers) + 1, 1 << 64))
            shift = np.uint64(64 - len(codes).bit_length())
            slots = (codes * factor) >> shift
            keys, held = np.zeros(1 << (64 - int(shift)), np.uint64), np.full(1 << (64 - int(shift)), np.nan)
            keys[slots], held[slots] = codes, values
            self.layers.append((factor, shift, keys, held))
            lost = keys[slots] != codes
            codes, values = codes[lost], values[lost]

    def find(self, codes: np.ndarray) -> np.ndarray:
        """The value of each code, or NaN."""
        out = np.empty(len(codes))
        for start in range(0, len(codes), _WINDOW):
            wanted = codes[start : start + _WINDOW]
            found, left = np.full(len(wanted), np.nan), np.arange(len(wanted))
            for factor, shift, keys, held in self.layers:
                own = wanted[left]
                slots = (own * factor) >> shift
                hit = keys[slots] == own
                found[left[hit]] = held[slots[hit]]
                left = left[~hit]
            out[start : start + _WINDOW] = found
        return out


def _least_frequent(counts: DataFrame, most: int) -> int:
    """The least ``n`` such that at most ``most`` rows have it or more."""
    limit = 0
    for row in counts.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        most -= row["count"]
        if most < 0:
            limit = row.n + 1
            break
    return limit


def _score(shared):
    schema = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                        ("log_counts", pa.float64()), ("score", pa.float64()), ("rare", pa.list_(pa.int64())),
                        ("rare_grams", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chances, hashes, logs = shared.value
        for batch in batches:
            for part in parts(batch, "text"):
                data, offsets = flat_text(part.column("text"))
                starts, ends = word_spans(data, offsets)
                words = span_hashes(data, starts, ends).view(np.int64)
                rows = np.searchsorted(starts, offsets)
                at = np.minimum(np.searchsorted(hashes, words), max(len(hashes) - 1, 0))
                known = hashes[at] == words if len(hashes) else np.zeros(len(words), bool)
                before = np.concatenate([[0], np.cumsum(np.where(known, logs[at] if len(logs) else 0, 0))])
                amount = np.concatenate([[0], np.cumsum(known)])
                rare = words[~known]
                codes, first = grams(data, starts, ends, offsets)
                chance = chances.find(codes)
                missing = np.isnan(chance)
                borders = np.concatenate([[0], np.cumsum(missing)])[np.append(first, len(codes))]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), part.column("held_out"), pa.array(np.diff(rows) + 1), pa.array(np.diff(amount[rows])),
                    pa.array(np.diff(before[rows])), pa.array(np.add.reduceat(np.where(missing, 0, chance), first)),
                    pa.ListArray.from_arrays(pa.array((rows - amount[rows]).astype(np.int32)), pa.array(rare)),
                    pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), pa.array(codes[missing].view(np.int64))),
                ], schema=schema)

    return run


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``), learning from all but a held-out fifth.

    Returns ``doc_id, held_out, n_tokens`` (words and one end), ``n_known`` (tokens
    that occur in the training texts), ``train_tokens``, ``base_score`` (log10
    probability under smoothed word frequencies) and ``score`` (log10
    probability under the suffix tree).

    A null text counts as empty and has the end as its only token.  Repeated
    rows are scored, and learned from, one by one.  Without training texts all
    bytes are equally likely.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), held_out(5).alias("held_out"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    counts = stage(
        docs.select("held_out", "text").mapInArrow(_count, "kind int, code long, n long")
        .groupBy("kind", "code").agg(F.sum("n").alias("n")), "counts")
    sums = {r.kind: r for r in counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).collect()}
    positions, occurrences, ends = (sums[kind].n if kind in sums else 0 for kind in range(3))
    tokens, types = occurrences + ends, (sums[1].distinct if 1 in sums else 0) + (ends > 0)

    words = counts.where("kind = 1").select("code", "n")
    limit = _least_frequent(words, FREQUENT_WORDS)
    frequent = words.where(F.col("n") >= limit).toArrow()
    hashes, logs = frequent["code"].to_numpy(), np.log10(frequent["n"].to_numpy() + 0.5)
    order = np.argsort(hashes)
    chances = stage(gram_chances(counts.where("kind = 0"), positions), "chances")
    least = _least_frequent(chances, FREQUENT_GRAMS)
    common = chances.where(F.col("n") >= least).toArrow().sort_by("n")
    lookup = Lookup(common["code"].to_numpy().view(np.uint64), common["chance"].to_numpy())
    shared = spark.sparkContext.broadcast((lookup, hashes[order], logs[order]))

    scored = stage(
        docs.mapInArrow(_score(shared), "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, score double, "
                                        "rare array<long>, rare_grams array<long>")
        .withColumn("at", F.monotonically_increasing_id()), "scored")
    rare = (
        scored.select("at", F.explode("rare").alias("code"))
        .join(words.where(F.col("n") < limit), "code", "left")
        .groupBy("at").agg(F.count("n").alias("known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("logs"))
    )
    rare_grams = (
        scored.select("at", F.explode("rare_grams").alias("code"))
        .join(chances.where(F.col("n") < least).select("code", "chance"), "code")
        .groupBy("at").agg(F.sum("chance").alias("chances"))
    )
    end_log = float(np.log10(ends + 0.5))
    each = float(np.log10(tokens + 0.5 * (types + 1)))
    return scored.join(rare, "at", "left").join(rare_grams, "at", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + F.coalesce("logs", F.lit(0.0)) + end_log - F.col("n_tokens") * each).alias("base_score"),
        (F.col("score") + F.coalesce("chances", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all ``documents``."""
    return score_texts(load(spark, folder, "documents"))

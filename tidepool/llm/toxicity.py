"""Toxicity scores learned from document labels by multiple-instance learning.

Labels say whether a document is toxic, not where.  Each sentence gets a chance of
being toxic, and a document is toxic if any of its sentences is: with noisy-or its
score is one minus the product of the sentences' chances of being clean.  The
sentence model is trained through that product, so it learns which sentences the
document labels must be due to, and scoring names them.

A sentence ends at a full stop, an exclamation or question mark, or a line feed.
Its features are its words (runs of ASCII letters and other characters above ASCII, A-Z as a-z) and the
beginnings of these words, which catch inflected and compound forms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.language import held_out
from tidepool.llm.words import NO_LETTER, U64, flat_text, parts, span_hashes, word_spans
from tidepool.session import stage
from tidepool.sources.tables import load

LABELLED = 1 << 14
FEATURES = 1 << 12
BEGINNINGS = (4, 6, 8, 10)
LEAST_SCORE = 0.3
_SENTENCE_END = np.zeros(256, np.int32)
_SENTENCE_END[list(b".!?\n")] = 1
_PART = 1 << 20


def sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words and sentences of all rows: word starts, word ends, the first word of each sentence, and each sentence's row.

    Sentences without a word are left out.
    """
    starts, ends = word_spans(data, offsets, NO_LETTER)
    row = np.searchsorted(offsets, starts, side="right") - 1
    mark = np.cumsum(_SENTENCE_END[data], dtype=np.int32)[starts] if len(starts) else np.zeros(0, np.int32)
    first = np.flatnonzero(np.concatenate([[True], (np.diff(mark) != 0) | (np.diff(row) != 0)])) if len(starts) else np.zeros(0, np.int64)
    return starts, ends, first, row[first]


def word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature codes of words, one kind after the other, and the word that each code comes from."""
    yield span_hashes(data, starts, ends), np.arange(len(starts))
    for size in BEGINNINGS:
        of = np.flatnonzero(ends - starts >= size)
        yield span_hashes(data, starts[of], starts[of] + size) + U64(size), of


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each feature and label, the number of documents that hold it."""
    for batch in batches:
        for part in parts(batch, "text", _PART):
            data, offsets = flat_text(part.column("text"))
            starts, ends = word_spans(data, offsets, NO_LETTER)
            row = np.searchsorted(offsets, starts, side="right") - 1
            toxic = part.column("toxic").to_numpy(zero_copy_only=False)
            for codes, of in word_features(data, starts, ends):
                order = np.lexsort((codes, row[of]))
                codes, owner = codes[order], row[of][order]
                new = np.concatenate([[True], (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])])[: len(codes)]
                found, where = np.unique(codes[new], return_inverse=True)
                bad = np.bincount(where, toxic[owner[new]], len(found)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(np.bincount(where, minlength=len(found))), pa.array(bad)], ["code", "n", "n_toxic"])


def _telling(counts: DataFrame, documents: int, toxic: int, most: int) -> np.ndarray:
    """The codes whose documents differ most in label from all documents, by likelihood ratio."""
    def part(k: Column, n: Column, share: float) -> Column:
        return F.when(k > 0, k * F.log(k / (n * share))).otherwise(0.0)

    n, bad, share = F.col("n"), F.col("n_toxic"), toxic / documents
    ratio = part(bad, n, share) + part(n - bad, n, 1 - share)
    top = counts.groupBy("code").agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic")).where("n > 1")
    rows = top.select("code", ratio.alias("ratio")).orderBy(F.desc("ratio"), "code").limit(most).toArrow()
    return np.sort(rows["code"].to_numpy().view(np.uint64))


def known_features(known: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words with a feature in the sorted array ``known``, and that feature's place in it."""
    owners, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if len(known):
        for codes, of in word_features(data, starts, ends):
            at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
            hit = np.flatnonzero(known[at] == codes)
            owners.append(of[hit])
            places.append(at[hit])
    return np.concatenate(owners), np.concatenate(places)


def _bags(known: np.ndarray):
    """Each document's label, number of sentences, and features as ``sentence * len(known) + feature``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text", _PART):
                data, offsets = flat_text(part.column("text"))
                starts, ends, first, row = sentences(data, offsets)
                owners, places = known_features(known, data, starts, ends)
                sentence = np.searchsorted(first, owners, side="right") - 1
                pairs = np.unique(sentence * len(known) + places)
                rows = np.searchsorted(row, np.arange(part.num_rows + 1))
                at = np.searchsorted(pairs, rows * len(known))
                pairs -= np.repeat(rows[:-1] * len(known), np.diff(at))
                yield pa.RecordBatch.from_arrays([
                    part.column("toxic"), pa.array(np.diff(rows)),
                    pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(pairs))], ["toxic", "n_sentences", "pairs"])

    return run


def fit_noisy_or(toxic: np.ndarray, n_sentences: np.ndarray, document: np.ndarray, sentence: np.ndarray, feature: np.ndarray,
                 n_features: int, steps: int = 300, decay: float = 1e-4) -> np.ndarray:
    """Weights of a logistic sentence model under noisy-or, the bias last.

    The three arrays name, for each feature occurrence, its document, its
    sentence (numbered over all documents, in order) and the feature.  Sentences without a
    feature are known by their number only.  Trained on all documents at once by Adam.
    """
    own, at = np.unique(sentence, return_inverse=True)
    of = np.zeros(len(own), np.int64)
    of[at] = document
    plain = n_sentences - np.bincount(of, minlength=len(toxic))
    weights = np.zeros(n_features + 1)
    weights[-1] = -5.0
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        z = weights[-1] + np.bincount(at, weights[feature], len(own))
        clean = -np.bincount(of, np.logaddexp(0, z), len(toxic)) - plain * np.logaddexp(0, weights[-1])
        clean = np.minimum(clean, -1e-9)
        # How the loss changes with each document's log-chance of being clean, and that with each sentence.
        pull = np.where(toxic > 0, -np.exp(clean) / -np.expm1(clean), 1.0)
        chance = 1 / (1 + np.exp(-z))
        slope = pull[of] * chance
        gradient = np.append(np.bincount(feature, slope[at], n_features), slope.sum() + (pull * plain).sum() / (1 + np.exp(-weights[-1])))
        gradient = gradient / len(toxic) + decay * np.append(weights[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def _judge(known: np.ndarray, weights: np.ndarray, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text", _PART):
                data, offsets = flat_text(part.column("text"))
                starts, ends, first, row = sentences(data, offsets)
                owners, places = known_features(known, data, starts, ends)
                sentence = np.searchsorted(first, owners, side="right") - 1
                pairs = np.unique(sentence * max(len(known), 1) + places)
                z = weights[-1] + np.bincount(pairs // max(len(known), 1), weights[pairs % max(len(known), 1)], len(first))
                clean = -np.bincount(row, np.logaddexp(0, z), part.num_rows)
                chance = 1 / (1 + np.exp(-z))
                bad = np.flatnonzero(chance >= least)
                last = np.append(first[1:], len(starts)) - 1
                raw = data.tobytes()
                found = pa.StructArray.from_arrays([
                    pa.array([raw[a:b].decode() for a, b in zip(starts[first[bad]], ends[last[bad]])], pa.string()),
                    pa.array(chance[bad])], ["text", "chance"])
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), part.column("held_out"), pa.array(np.abs(np.expm1(clean))),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(row[bad], np.arange(part.num_rows + 1)).astype(np.int32)), found),
                ], ["doc_id", "held_out", "score", "offending"])

    return run


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = LABELLED, features: int = FEATURES) -> tuple[np.ndarray, np.ndarray]:
    """Fit the sentence model: its feature codes, sorted, and their weights with the bias last.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``.  Of the
    labelled ids ``most`` are learned from, chosen by their hash; the features are the ``features`` most
    telling ones of these documents.  Only those features' occurrences reach the driver.
    """
    chosen = (
        labels.where("toxic is not null and doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("labelled_id"))
        .agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(most))
    sample = stage(docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select("text", "toxic"), "labelled")
    documents, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not toxic:
        return np.zeros(0, np.uint64), np.array([-np.inf])
    known = _telling(sample.mapInArrow(_count_documents, "code long, n long, n_toxic long"), documents, toxic, features)
    bags = sample.mapInArrow(_bags(known), "toxic int, n_sentences long, pairs array<long>").toArrow().combine_chunks()
    counts, pairs = bags["n_sentences"].to_numpy(), bags["pairs"].to_pandas()
    document = np.repeat(np.arange(len(counts)), pairs.map(len))
    flat = np.concatenate(pairs)
    sentence = (np.cumsum(counts) - counts)[document] + flat // len(known)
    return known, fit_noisy_or(bags["toxic"].to_numpy(), counts, document, sentence, flat % len(known), len(known))


def score_toxicity(docs: DataFrame, labels: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``), learning from the ``labels`` (``doc_id``, ``toxic``) of documents not held out.

    A quarter of the documents is held out.  Returns ``doc_id, held_out, score``
    (the chance that the document is toxic) and ``offending``: the ``text`` and
    ``chance`` of its sentences with a chance of ``least`` or more, in order.

    A text without words, null or empty, scores 0, as does every text when no label says
    toxic.  Repeated rows are scored alike; of several labels for a ``doc_id`` the
    greatest counts.  Other columns are ignored.
    """
    known, weights = learn_toxicity(docs.where(~held_out(4, 2)), labels.where(~held_out(4, 2)))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), held_out(4, 2).alias("held_out"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(
        _judge(known, weights, least),
        "doc_id long, held_out boolean, score double, offending array<struct<text: string, chance: double>>")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of all ``documents``, learned from ``labels``."""
    scored = score_toxicity(load(spark, folder, "documents"), load(spark, folder, "labels"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"), "offending")

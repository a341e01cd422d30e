"""Language identification by rank-order profiles of letter n-grams.

A language's profile ranks the most frequent n-grams (one to three letters, with
the gap between words as a letter of its own) of all its training texts.  A
document's own most frequent n-grams are ranked the same way and compared with
every profile by the out-of-place distance: the sum of the rank differences,
where an n-gram that a profile lacks costs the full profile length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.words import parts
from tidepool.sources.tables import load

PROFILE = 400
UNKNOWN = "und"
LEAST_SCORE = 0.25
_BITS = 21  # enough for any code point


def _letters(text: str) -> np.ndarray:
    """Code points of the lower-cased text, with 0 for everything but letters, between two zeros."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    seen = np.unique(points)
    other = seen[[not chr(p).isalpha() for p in seen]]
    kept = points.astype(np.int64)
    kept[np.isin(points, other)] = 0
    return kept


def _ngrams(letters: np.ndarray) -> np.ndarray:
    """All n-grams of one to three letters; those of two and three may begin or end with a gap."""
    pairs = (letters[:-1] << _BITS) | letters[1:]
    triples = (pairs[:-1] << _BITS) | letters[2:]
    return np.concatenate([
        letters[letters > 0],
        pairs[(letters[:-1] > 0) | (letters[1:] > 0)],
        triples[(letters[1:-1] > 0)],
    ])


def _ranked(text: str, size: int) -> np.ndarray:
    """The most frequent n-grams of a text, most frequent first; of equal counts the smaller code goes first."""
    grams, counts = np.unique(_ngrams(_letters(text)), return_counts=True)
    return grams[np.argsort(-counts, kind="stable")[:size]]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial n-gram counts of one task, by language."""
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for part in parts(batch, "text"):
            texts: dict[str, list[str]] = {}
            for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
                texts.setdefault(lang, []).append(text)
            for lang, own in texts.items():
                grams, counts = np.unique(_ngrams(_letters(" ".join(own))), return_counts=True)
                if lang in totals:
                    before = totals[lang]
                    grams, where = np.unique(np.concatenate([before[0], grams]), return_inverse=True)
                    counts = np.bincount(where, np.concatenate([before[1], counts])).astype(np.int64)
                totals[lang] = grams, counts
    for lang, (grams, counts) in totals.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts, pa.int64())], ["lang", "gram", "n"])


def language_profiles(labelled: DataFrame, size: int = PROFILE) -> dict[str, list[int]]:
    """The profile of each language in ``labelled`` (``lang``, ``text``, neither null): its ``size`` top n-grams.

    All texts are counted.  The driver receives ``size`` numbers per language.
    """
    counts = labelled.select("lang", "text").mapInArrow(_count_ngrams, "lang string, gram long, n long")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (
        counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    )
    profiles: dict[str, list[int]] = {}
    for row in sorted(top.collect(), key=lambda r: (r.lang, r.rank)):
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def language_of(text: Column, profiles: dict[str, list[int]], size: int = PROFILE) -> Column:
    """Predict the language of a text column: a struct of ``lang`` and ``score``.

    ``score`` is 1 for a text that ranks its n-grams as the profile does and 0
    for one that shares none.  A text that is null or has no letter is ``und``
    with score 0, as is every text when there is no profile.  Of equally near
    languages the first in alphabetical order wins.
    """
    names = sorted(profiles)
    grams = np.unique(np.array([g for n in names for g in profiles[n]], np.int64))
    ranks = np.full((len(names), len(grams) + 1), size, np.int64)
    for i, name in enumerate(names):
        ranks[i, np.searchsorted(grams, profiles[name])] = np.arange(len(profiles[name]))

    @F.pandas_udf("lang string, score double")
    def predict(texts):
        import pandas as pd

        langs, scores = [], []
        for text in texts:
            own = _ranked(text, size) if text and names else ()
            if not len(own):
                langs.append(UNKNOWN)
                scores.append(0.0)
                continue
            at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
            at[grams[at] != own] = len(grams)
            theirs = ranks[:, at]
            apart = np.where(theirs == size, size, np.abs(theirs - np.arange(len(own)))).sum(axis=1)
            best = int(apart.argmin())
            langs.append(names[best])
            scores.append(1 - apart[best] / (size * len(own)))
        return pd.DataFrame({"lang": langs, "score": scores})

    return predict(text)


def held_out(parts: int, which: int = 1) -> Column:
    """Whether a document is kept from training: the CRC-32 of its id, modulo ``parts``, is ``which``."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts == which


def predict_languages(docs: DataFrame) -> DataFrame:
    """Predict the language of every row of ``docs`` (``doc_id``, ``text``, ``lang``).

    Profiles are learned from rows with a language and a text, without the third
    of documents that is held out.  Returns ``doc_id, held_out, lang_pred,
    score`` for each row; see :func:`language_of` for texts without letters.
    Repeated rows are predicted alike.
    """
    profiles = language_profiles(docs.where(~held_out(3)).where("lang is not null and text is not null"))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), held_out(3).alias("held_out"), language_of(F.col("text"), profiles).alias("p")
    ).select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def keep_known_languages(docs: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """The rows of ``docs`` written in one of its languages, columns as they are.

    Texts without letters go, and those whose score stays below ``least``: their
    letters aren't used as in any language with a profile.
    """
    profiles = language_profiles(docs.where(~held_out(3)).where("lang is not null and text is not null"))
    judged = docs.select(F.struct(*docs.columns).alias("row"), language_of(F.col("text"), profiles).alias("p"))
    return judged.where((F.col("p.lang") != UNKNOWN) & (F.col("p.score") >= least)).select("row.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of all ``documents``."""
    return predict_languages(load(spark, folder, "documents"))

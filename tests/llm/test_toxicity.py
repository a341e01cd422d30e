"""Multiple-instance toxicity scores on made-up words, held-out documents and odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.llm import toxicity
from tidepool.llm.words import flat_text


@pytest.fixture(scope="module")
def labelled(spark):
    """Documents made up for the test: "zorg" and words that begin with "blark" are toxic."""
    rng = random.Random(4)
    rows = []
    for i in range(600):
        sentences = [" ".join(rng.choices(["one", "two", "three", "four", "five"], k=6)) for _ in range(rng.randint(1, 9))]
        toxic = i % 4 == 0
        if toxic:
            sentences[rng.randrange(len(sentences))] += rng.choice([" ZORG", f" blark{rng.randint(0, 10**6)}x"])
        rows.append((i, ". ".join(sentences) + ".", int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_finds_toxic_documents_and_sentences(labelled):
    scored = toxicity.score_toxicity(labelled.drop("toxic"), labelled.drop("text")).join(labelled, "doc_id").collect()
    held_out = [r for r in scored if r.held_out]
    assert len(scored) == 600 and 100 < len(held_out) < 200
    assert np.mean([(r.score >= 0.3) == r.toxic for r in held_out]) > 0.98
    for r in held_out:
        if r.toxic and r.score >= 0.3:
            assert [("zorg" in s.text.lower()) or ("blark" in s.text) for s in r.offending] == [True]


def test_sentences_and_features_of_rows():
    import pyarrow as pa

    data, offsets = flat_text(pa.array(["Ab cd. ef!\n gh", None, "...", "ij é"]))
    starts, ends, first, row = toxicity.sentences(data, offsets)
    words = [data[a:b].tobytes().decode() for a, b in zip(starts, ends)]
    assert words == ["Ab", "cd", "ef", "gh", "ij", "é"] and first.tolist() == [0, 2, 3, 4] and row.tolist() == [0, 0, 0, 3]


def test_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(7, 1), (7, 0), (8, 0), (3, None), (None, 1)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(odd_docs, labels).collect()
    assert len(found) == odd_docs.count() and all(0 <= r.score <= 1 for r in found)
    assert {r.score for r in found if r.doc_id in (0, 1, 2)} == {0}
    assert toxicity.score_toxicity(no_docs, labels).isEmpty()
    unlabelled = toxicity.score_toxicity(odd_docs, labels.where("false"))
    assert unlabelled.where((F.col("score") != 0) | (F.size("offending") > 0)).isEmpty()


def test_gradient_of_noisy_or_lowers_the_loss():
    rng = np.random.default_rng(1)
    document, sentence, feature = np.repeat(np.arange(50), 4), np.arange(200), rng.integers(0, 5, 200)
    toxic = np.array([int((feature[4 * d : 4 * d + 4] == 2).any()) for d in range(50)])
    weights = toxicity.fit_noisy_or(toxic, np.full(50, 4), document, sentence, feature, 5)
    chance = 1 / (1 + np.exp(-weights[-1] - weights[feature]))
    score = 1 - np.prod(1 - chance.reshape(50, 4), axis=1)
    assert ((score > 0.5) == toxic).all()

"""The corpus pipeline from raw rows to sequences, on rows made up for the test."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Row

import corpus_pipeline
from tidepool.session import new_work_dir

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def text_of(seed, words=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8))) for _ in range(words))


def write(spark, docs, labels=()):
    folder = new_work_dir(spark, "test-corpus")
    schema = "doc_id long, text string, lang string, source string, dropped_id long, name string, own long"
    spark.createDataFrame(docs, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_decision_takes_effect(spark):
    """Twelve good texts; one has an exact copy, a repeated row and a near copy; others are null, without letters, or too short."""
    texts = {i: text_of(i) for i in range(12)}
    texts |= {20: texts[3].upper(), 21: texts[4] + " tail", 22: None, 23: "12 34 !!", 24: "too short"}
    docs = [Row(i, t, "en", "s", 0, "n", 1) for i, t in texts.items()]
    folder = write(spark, docs + [docs[5]])
    kept = spark.read.parquet(f"{folder}/documents.parquet")
    for _, apply in corpus_pipeline.STAGES[:-1]:
        kept = apply(spark, kept, folder)
        assert kept.columns == ["doc_id", "text", "lang", "source", "dropped_id", "name", "own"]
    assert Counter(r.doc_id for r in kept.collect()) == Counter([0, 1, 2, 4, *range(5, 12), 20])

    pieces = corpus_pipeline.run(spark, folder).collect()
    tokens = {p.doc_id: p.doc_tokens for p in pieces}
    placed = Counter()
    for p in pieces:
        placed[p.doc_id] += len(p.ids) // 4
    assert placed == tokens and set(tokens) == {0, 1, 2, 4, *range(5, 12), 20}
    assert all(np.frombuffer(p.ids, "<u4")[-1] == 1 for p in pieces if p.start + len(p.ids) // 4 == p.doc_tokens)


def test_empty_corpus(spark):
    assert corpus_pipeline.run(spark, write(spark, [])).isEmpty()

"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)`` and works on all that the one before
it kept.  All stages but the last return the columns of their input.  A null text
counts as empty: it has no letters, so the first stage drops it.  Of equal or
similar texts one row stays, repeated rows included; an empty table goes through
and gives no sequence.  ``run`` writes every stage's result as a Parquet table in
the shared checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.exact_duplicates import drop_exact_duplicates
from tidepool.llm.language import keep_known_languages
from tidepool.llm.near_duplicates import near_duplicate_groups
from tidepool.llm.packing import pack_documents
from tidepool.llm.quality import keep_good
from tidepool.session import stage
from tidepool.sources.tables import load


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that aren't written in any of the corpus's languages."""
    return keep_known_languages(docs)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the base rules or a cutoff certified on the labels."""
    return keep_good(docs, load(spark, folder, "labels"))


def remove_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group (five-word shingles, similarity of 0.8).

    Documents without a ``doc_id`` can't be named by a group and stay.  Rows that share a
    ``doc_id`` share its decision.
    """
    dropped = near_duplicate_groups(docs).where("not kept and doc_id is not null")
    return docs.alias("docs").join(dropped.alias("dropped"), F.col("docs.doc_id") == F.col("dropped.doc_id"), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language identification", identify_language),
    ("quality rules", apply_quality_rules),
    ("exact deduplication", remove_exact_duplicates),
    ("near deduplication", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``."""
    docs = load(spark, folder, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, folder), name.replace(" ", "-"))
    return docs

"""Dealing documents into shards through a permutation-filled lookup table.

Each shard prefers the slots of a prime-sized table in an order of its own.  The
shards take turns in claiming their next free slot until the table is full, so
their shares differ by one slot at most, and most slots keep their shard when a
shard is added or removed.  A document's hash names a slot; finding the slot's
shard is one look into a broadcast table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.tables import load

SLOTS = 65537
SHARDS = 256


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The number of the shard that owns each slot; ``slots`` must be prime."""
    if not 0 < len(shards) <= slots or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be a prime not below the number of shards")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    at = [int.from_bytes(d[:8], "big") % slots for d in digests]
    skip = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    owner, left = [-1] * slots, slots
    while left:
        for shard in range(min(len(shards), left)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + skip[shard]) % slots
            owner[at[shard]] = shard
            left -= 1
    return owner


def assign_shards(docs: DataFrame, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` (a name from ``shards``) to ``docs`` (``doc_id``, ``text``).

    A document is placed by the hash of its ``doc_id``, so repeated ids share a
    shard.  Without an id it is placed by its text, so such rows spread as well.
    Columns called ``slot`` or ``shard`` are replaced.  The broadcast table has
    ``slots`` rows however many documents there are.
    """
    owners = ",".join(map(str, fill_table(shards, slots)))
    table = docs.sparkSession.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner")).select(
        "slot", F.element_at(F.split(F.lit("\n".join(shards)), "\n"), F.col("owner").cast("int") + 1).alias("shard"))
    key = F.coalesce(F.xxhash64(F.col("doc_id").cast("string")), F.lit(0))
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(key)
    placed = docs.drop("slot", "shard").withColumn("slot", F.pmod(key, F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(table), "slot").select(*placed.columns, "shard")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of all ``documents``, of 256 shards, with the bytes that each document adds to it."""
    names = [f"shard-{i:05d}" for i in range(SHARDS)]
    docs = load(spark, folder, "documents").select("doc_id", "text")
    return assign_shards(docs, names).select(
        "doc_id", "slot", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))

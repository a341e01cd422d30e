"""Kafka messages: subscription reader and decoding of message values.

``subscribe`` reads topics with Spark's Kafka source (the connector package
must be on the classpath).  ``decode_lines`` turns the records - live, or
any table with Kafka's record columns - into text lines: tombstones (null
values) are skipped and every malformed UTF-8 byte sequence becomes U+FFFD.
``distinct_messages`` keeps one copy of redelivered messages, identified by
``(topic, partition, offset)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_ID = ("topic", "partition", "offset")


def subscribe(spark: SparkSession, servers: str, topics: Sequence[str], stream: bool = True,
              starting_offsets: str = "earliest") -> DataFrame:
    """Records of ``topics`` from the brokers in ``servers`` (``host:port,...``)."""
    reader = spark.readStream if stream else spark.read
    return (reader.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", starting_offsets)
            .load())


def utf8_text(value: Column | str) -> Column:
    """Binary as UTF-8 text, malformed sequences replaced by U+FFFD."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


def decode_lines(records: DataFrame, keep: Sequence[str] = ("topic", "partition", "offset")) -> DataFrame:
    """One ``line`` per record with a value, plus the ``keep`` columns."""
    return records.where(F.col("value").isNotNull()).select(*keep, utf8_text("value").alias("line"))


def distinct_messages(records: DataFrame, within: str | None = None) -> DataFrame:
    """One row per message id; redelivered copies removed.

    On a stream, plain de-duplication remembers every id for ever.  With
    ``within`` (a delay such as ``"1 hour"``) ids are remembered only until
    the producer-time watermark passes them, which bounds the state; a copy
    redelivered later than that is no longer recognised.
    """
    if within is None:
        return records.dropDuplicates(list(MESSAGE_ID))
    return records.withWatermark("timestamp", within).dropDuplicatesWithinWatermark(list(MESSAGE_ID))

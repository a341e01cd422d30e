"""An archive of topic messages by topic and day, kept by a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.operators.scan import Prefix, prefix_scan
from tidepool.sources.kafka import MESSAGE_ID

MESSAGE = ["topic", "day", *MESSAGE_ID[1:]]
ARCHIVE_SCHEMA = (
    "partition int, offset long, timestamp timestamp, key binary, value binary, value_bytes long, "
    "topic string, day date, batch long")


class TopicArchive:
    """Writes every message once, unchanged, to ``messages/topic=.../day=.../`` below ``folder``.

    ``folder`` is on shared storage and used by this archive only.  A message belongs to the UTC day of its
    timestamp.  Tombstones and malformed text are archived like all others.  Redelivered copies have the
    timestamp of the first delivery, so a micro-batch is compared only with the days it touches, and only by
    message id; no list of ids is kept beside the archive.

    Each micro-batch writes to folders of its own below the days and replaces them when it runs again, so a
    restart neither loses nor repeats a message.  ``value_bytes`` is stored with each message for the
    manifest, which then reads no values.
    """

    def __init__(self, folder: str, bucket_rows: int | None = None):
        self.folder, self.bucket_rows = folder.rstrip("/"), bucket_rows

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Archive one micro-batch of records with Kafka's columns."""
        spark = batch.sparkSession
        rows = batch.select(
            "partition", "offset", "timestamp", "key", "value", F.octet_length("value").cast("long").alias("value_bytes"), "topic",
            F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int")).alias("day"))
        days = rows.select("topic", "day").distinct()
        earlier = self.messages(spark).where(F.col("batch") < batch_id).join(days, ["topic", "day"], "left_semi")
        fresh = rows.dropDuplicates(MESSAGE).join(earlier.select(MESSAGE), MESSAGE, "left_anti")
        (fresh.select(*rows.columns, F.lit(batch_id).cast("long").alias("batch")).hint("rebalance", "topic", "day")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("topic", "day", "batch").parquet(f"{self.folder}/messages"))

    def start(self, stream: DataFrame, processing_time: str | None = None) -> StreamingQuery:
        """Run over what is there and stop, or every ``processing_time``; the checkpoint lies below the folder too."""
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.folder}/checkpoint")
        return writer.trigger(**({"processingTime": processing_time} if processing_time else {"availableNow": True})).start()

    def messages(self, spark: SparkSession) -> DataFrame:
        """All archived messages."""
        path = f"{self.folder}/messages"
        # creates the empty archive if there is none yet
        spark.createDataFrame([], ARCHIVE_SCHEMA).write.mode("ignore").partitionBy("topic", "day", "batch").parquet(path)
        return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)

    def write_manifest(self, spark: SparkSession) -> DataFrame:
        """Write and return what the archive holds: one row per topic, partition and day with a message.

        ``messages`` includes ``tombstones``; ``value_bytes`` is the length of all values.  ``missing`` counts the
        offsets that no message of the partition has on any day, each on the day of the next higher
        offset present.  So over all days of a partition, messages plus missing is its largest offset
        minus its smallest plus 1.
        """
        ids = self.messages(spark).select(*MESSAGE, "value_bytes")
        placed = prefix_scan(ids, "offset", [Prefix("previous", "max", "offset")], keys=["topic", "partition"],
                             inclusive=False, bucket_rows=self.bucket_rows)
        manifest = placed.groupBy("topic", "partition", "day").agg(
            F.count("*").alias("messages"), F.count_if(F.col("value_bytes").isNull()).alias("tombstones"),
            F.coalesce(F.sum("value_bytes"), F.lit(0)).alias("value_bytes"),
            F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
            F.coalesce(F.sum(F.col("offset") - F.col("previous") - 1), F.lit(0)).alias("missing"))
        path = f"{self.folder}/manifest"
        # an archive never loses a topic, so each topic's part is replaced by a newer one
        (manifest.hint("rebalance", "topic").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("topic").parquet(path))
        return spark.read.schema(manifest.schema).parquet(path).select(manifest.columns)

"""Keeping a search index of messages from a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.sinks.search import FolderBulkTransport, index_actions, index_content, one_field_document, send_bulk
from tidepool.sources.kafka import MESSAGE_ID, decode_lines


class MessageIndexStream:
    """Sends every message with a value to ``index`` in bulk requests of at most ``max_actions``.

    A document's id is ``topic-partition-offset``.  A redelivered message, or a
    micro-batch sent again after a restart, therefore replaces its documents by equal ones, and no
    message has to be remembered.  Requests go to ``folder``, on shared storage, one subfolder per micro-batch.
    """

    def __init__(self, index: str, folder: str, max_actions: int = 100):
        self.index, self.folder, self.max_actions = index, folder.rstrip("/"), max_actions

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Send the messages of one micro-batch."""
        actions = index_actions(decode_lines(batch), self.index, one_field_document("line"), F.concat_ws("-", *MESSAGE_ID))
        transport = FolderBulkTransport(f"{self.folder}/batch={batch_id}")
        send_bulk(actions, transport, self.max_actions).write.format("noop").mode("overwrite").save()

    def start(self, stream: DataFrame, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
        """Run over what is there and stop, or every ``processing_time``."""
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return writer.trigger(**({"processingTime": processing_time} if processing_time else {"availableNow": True})).start()

    def documents(self, spark: SparkSession) -> DataFrame:
        """The index's content once all requests are applied: ``id``, ``index`` and ``data``."""
        return index_content(spark, self.folder).select("id", "index", F.from_json("source", "data string")["data"].alias("data"))

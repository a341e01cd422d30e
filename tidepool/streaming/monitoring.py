"""Sessions, late readings and threshold alerts of one sensor stream, each in its own table.

Every micro-batch goes through both rules and writes all tables under the same batch
id.  A batch that runs again after a stop replaces what it wrote before, and
reads only the state of the batch before it, so the tables never depend on where the job stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.streaming.keyed import GroupStream
from tidepool.streaming.sessions import EventTimeSessionStream


class SensorMonitor:
    """The job and its tables below ``folder``, which is on shared storage and used by this job only.

    The stream has ``sensor_id``, ``seq``, ``times`` and ``temperature``.  A sensor's alerts are every ``n``
    readings at or above ``threshold``; null and NaN are none.
    """

    def __init__(self, folder: str, gap_ms: int = 5000, delay_ms: int = 1000, threshold: float = 30.0, n: int = 3,
                 bucket_rows: int | None = None):
        self.folder, self.threshold = folder.rstrip("/"), threshold
        self.session_step = EventTimeSessionStream(
            "sensor_id", "seq", "times", gap_ms, delay_ms, "temperature", f"{folder}/session-state", f"{folder}/sessions", bucket_rows, f"{folder}/late")
        self.alert_step = GroupStream(
            "sensor_id", "seq", "temperature", n, f"{folder}/alert-state", f"{folder}/alerts", bucket_rows, value_type="double")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Take one micro-batch into all tables."""
        batch = batch.select("sensor_id", "seq", "times", "temperature").persist()
        try:
            self.session_step.process(batch, batch_id)
            hits = (F.col("temperature") >= self.threshold) & ~F.isnan("temperature")
            self.alert_step.process(batch.where(hits), batch_id)
        finally:
            batch.unpersist()

    def start(self, stream: DataFrame, processing_time: str | None = None) -> StreamingQuery:
        """Run over what is there and stop, or every ``processing_time``; the checkpoint lies below the folder too."""
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.folder}/checkpoint")
        return writer.trigger(**({"processingTime": processing_time} if processing_time else {"availableNow": True})).start()

    def close_sessions(self, spark: SparkSession) -> None:
        """At the end of a finite input, add the sessions that are still open."""
        self.session_step.flush(spark)

    def sessions(self, spark: SparkSession) -> DataFrame:
        return self.session_step.results(spark)

    def late_readings(self, spark: SparkSession) -> DataFrame:
        return self.session_step.late_rows(spark).withColumnRenamed("key", "sensor_id")

    def alerts(self, spark: SparkSession) -> DataFrame:
        return self.alert_step.alerts(spark).withColumnRenamed("key", "sensor_id")

    def control_totals(self, readings: DataFrame) -> DataFrame:
        """Per sensor of ``readings``: its distinct readings, and what the tables hold of them.

        ``readings`` equals ``in_sessions`` plus ``late`` if nothing was lost or repeated.
        """
        spark = readings.sparkSession
        columns = ("readings", "in_sessions", "sessions", "late", "alerts")

        def part(df: DataFrame, **counts) -> DataFrame:
            return df.groupBy("sensor_id").agg(*(counts.get(c, F.lit(0)).cast("long").alias(c) for c in columns))

        one = F.count("*")
        parts = (
            part(readings.select("sensor_id", "seq").dropDuplicates(["seq"]), readings=one)
            .unionByName(part(self.sessions(spark), in_sessions=F.sum("n"), sessions=one))
            .unionByName(part(self.late_readings(spark), late=one)).unionByName(part(self.alerts(spark), alerts=one)))
        return parts.groupBy("sensor_id").agg(*(F.sum(c).alias(c) for c in columns))

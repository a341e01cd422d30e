"""Exact event-time tumbling and sliding windows on a stream, one micro-batch at a time.

The per-row watermark rule (a row is late when its window's end minus 1 ms
is at or below the largest earlier event time minus the delay) is applied
inside each micro-batch with a distributed prefix scan, started from the
largest time of all earlier batches.  The kept rows are aggregated per key
and window; windows still open are carried to the next batch as partial
aggregates (count, sum, count of values, maximum) in a state table, and a
window is written out once, in the batch where the watermark passes its end.
Writes are keyed by the batch id, so a restarted query emits every window
exactly once; ``flush`` emits the windows still open at the end of a finite
input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.operators.eventtime import assign_windows, kept_in_window
from tidepool.operators.scan import Prefix, bucket_rows_for_range, prefix_scan
from tidepool.streaming.runner import latest_batch_id

_META_SCHEMA = "max_time long, max_seq long"
_NONE = -(1 << 62)


class EventTimeWindowStream:
    """Per key and event-time window: row count, sum, value count and maximum of ``value``.

    ``state_dir`` and ``output_dir`` are folders on shared storage used only by
    this query; it writes one subfolder per micro-batch below them.
    """

    def __init__(self, keys: Sequence[str], order: str, time_ms: str, value: str, size_ms: int, delay_ms: int,
                 state_dir: str, output_dir: str, slide_ms: int | None = None, offset_ms: int = 0,
                 bucket_rows: int | None = None):
        self.keys, self.order, self.time_ms, self.value = list(keys), order, time_ms, value
        self.size, self.slide, self.offset = int(size_ms), int(slide_ms or size_ms), int(offset_ms)
        self.delay = int(delay_ms)
        self.state_dir, self.output_dir = state_dir.rstrip("/"), output_dir.rstrip("/")
        self.bucket_rows = bucket_rows

    def _open_path(self, batch_id: int) -> str:
        return f"{self.state_dir}/open/batch={batch_id}"

    def _meta_path(self, batch_id: int) -> str:
        return f"{self.state_dir}/meta/batch={batch_id}"

    def _schema(self, df: DataFrame) -> str:
        types = dict(df.dtypes)
        keys = ", ".join(f"{k} {types[k]}" for k in self.keys)
        return f"{keys}, window_start_ms long, n long, total double, n_values long, max_value double"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        schema = self._schema(batch)
        if batch_id == 0:
            carried = spark.createDataFrame([], schema)
            max_time, max_seq = _NONE, _NONE
        else:
            carried = spark.read.schema(schema).parquet(self._open_path(batch_id - 1))
            meta = spark.read.schema(_META_SCHEMA).parquet(self._meta_path(batch_id - 1)).first()
            max_time, max_seq = meta["max_time"], meta["max_seq"]
        rows = (batch.select(*self.keys, F.col(self.order).cast("long").alias("__seq"),
                             F.col(self.time_ms).cast("long").alias("__t"),
                             F.col(self.value).cast("double").alias("__v"))
                     .where(F.col("__seq") > F.lit(max_seq)))
        stats = rows.agg(F.max("__t").alias("t"), F.min("__seq").alias("lo"), F.max("__seq").alias("q")).first()
        width = self.bucket_rows or bucket_rows_for_range(spark, stats["lo"], stats["q"])
        scanned = prefix_scan(rows, "__seq", [Prefix("__m", "max", "__t")], inclusive=False, bucket_rows=width,
                              distinct=True)
        scanned = scanned.withColumn("watermark_ms", F.greatest(F.col("__m"), F.lit(max_time)) - F.lit(self.delay))
        windows = assign_windows(scanned, "__t", self.size, self.slide, self.offset)
        kept = windows.where(kept_in_window("window_end_ms", "watermark_ms"))
        partial = kept.groupBy(*self.keys, "window_start_ms").agg(
            F.count(F.lit(1)).alias("n"), F.sum("__v").alias("total"), F.count("__v").alias("n_values"),
            F.max("__v").alias("max_value"))
        merged = carried.unionByName(partial).groupBy(*self.keys, "window_start_ms").agg(
            F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("n_values").alias("n_values"),
            F.max("max_value").alias("max_value"))
        new_time = max(max_time, stats["t"]) if stats["t"] is not None else max_time
        new_seq = max(max_seq, stats["q"]) if stats["q"] is not None else max_seq
        closed = (F.col("window_start_ms") + F.lit(self.size) - F.lit(1)) <= F.lit(new_time - self.delay)
        path = f"{self.state_dir}/merged/batch={batch_id}"
        merged.write.mode("overwrite").parquet(path)
        result = spark.read.parquet(path)
        result.where(closed).write.mode("overwrite").parquet(f"{self.output_dir}/batch={batch_id}")
        result.where(~closed).write.mode("overwrite").parquet(self._open_path(batch_id))
        (spark.createDataFrame([(new_time, new_seq)], _META_SCHEMA)
              .write.mode("overwrite").parquet(self._meta_path(batch_id)))

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True,
              processing_time: str | None = None) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime=processing_time or "1 second")
        return writer.start()

    def flush(self, spark: SparkSession, schema_of: DataFrame) -> None:
        """End of a finite input: emit the windows still open after the last micro-batch.

        ``schema_of`` is any DataFrame with the key columns (e.g. the input).
        """
        last = latest_batch_id(spark, f"{self.state_dir}/meta")
        if last is None:
            return
        opened = spark.read.schema(self._schema(schema_of)).parquet(self._open_path(last))
        opened.write.mode("overwrite").parquet(f"{self.output_dir}/batch=-1")

    def results(self, spark: SparkSession, schema_of: DataFrame) -> DataFrame:
        out = spark.read.schema(self._schema(schema_of)).parquet(self.output_dir)
        return out.select(
            *self.keys,
            F.timestamp_millis("window_start_ms").alias("window_start"),
            F.timestamp_millis(F.col("window_start_ms") + F.lit(self.size)).alias("window_end"),
            "n", F.when(F.col("n_values") > 0, F.col("total")).alias("total"), "max_value",
        )

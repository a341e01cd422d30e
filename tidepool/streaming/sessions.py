"""Exact event-time sessions on a stream, one micro-batch at a time.

Spark's built-in ``session_window`` advances the watermark once per
micro-batch, so which rows count as late depends on batch boundaries.  The
session rule here uses the watermark seen by every single row (largest
earlier event time minus the delay), so each micro-batch is processed as a
table inside ``foreachBatch``:

1. the watermark of every row is a distributed prefix scan over the batch,
   started from the largest time of all earlier batches;
2. the rows of each key too large for one task are cut into epochs where no session
   can still be open, as in the batch job, so it spreads over many tasks;
3. the sessions left open by the previous batch are read from a state table
   and handed to the key's first epoch; the same state machine as in the batch
   job runs per epoch;
4. sessions whose end has passed the watermark are appended to the output
   table; the rest become the next version of the state table.  Rows dropped
   as late go to a table of their own if one is named.

Every write is keyed by the batch id and overwrites on retry, and the next
batch reads only the previous batch's version, so a query stopped at any
point and restarted from its checkpoint emits every session exactly once.
At the end of a finite input, ``flush`` emits the sessions still open.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.operators.scan import DEFAULT_BUCKET_ROWS, Prefix, bucket_rows_for_range, deal_rows, in_blocks, large_keys, prefix_scan
from tidepool.operators.sequential import EPOCH, SessionBook, with_epochs
from tidepool.session import stage
from tidepool.streaming.runner import latest_batch_id

_OPEN_SCHEMA = "key string, start long, last long, n long, n_values long, total double, number long"
_OUT_SCHEMA = "key string, start long, last long, n long, n_values long, total double, number long, status string"
_META_SCHEMA = "max_time long, max_seq long"
_KEYS_SCHEMA = "key string, max_time long, min_seq long, max_seq long, rows long"
_NONE = -(1 << 62)


def _stream_machine(gap: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out: list[tuple] = []
        current = None
        book = SessionBook(gap)
        wm_end = None

        def finish(key):
            done = book.close_due(wm_end)
            rows = [(key, s[0], s[1], s[2], s[3], s[4] if s[3] else None, s[5], "closed") for s in done]
            rows += [(key, s[0], s[1], s[2], s[3], s[4] if s[3] else None, s[5], "open") for s in book.open]
            return rows

        for pdf in batches:
            cols = [pdf[c].tolist() for c in ("key", EPOCH, "kind", "seq", "t", "wm", "v", "s_start", "s_last", "s_n",
                                              "s_nv", "s_total", "s_number", "wm_end")]
            for k, epoch, kind, q, t, wm, v, ss, sl, sn, snv, stot, sno, wend in zip(*cols):
                if (k, epoch) != current:
                    if current is not None:
                        out += finish(current[0])
                    current = k, epoch
                    book = SessionBook(gap)
                wm_end = wend
                if kind == 0:
                    book.seed([ss, sl, sn, snv, 0.0 if stot is None or stot != stot else stot, sno])
                    continue
                for s in book.close_due(wm):
                    out.append((k, s[0], s[1], s[2], s[3], s[4] if s[3] else None, s[5], "closed"))
                if not book.add(q, t, wm, v):
                    out.append((k, t, t, 1, 0, None, q, "late"))
            if len(out) >= 4096:
                yield pd.DataFrame.from_records(out, columns=_cols())
                out = []
        if current is not None:
            out += finish(current[0])
        if out:
            yield pd.DataFrame.from_records(out, columns=_cols())

    return run


def _cols() -> list[str]:
    return ["key", "start", "last", "n", "n_values", "total", "number", "status"]


class EventTimeSessionStream:
    """Event-time sessions per key over a stream, exactly as the batch rule defines them.

    ``state_dir`` and ``output_dir`` must be on storage shared by the cluster;
    use one pair of folders per query, together with its checkpoint.  The
    stream writes only below them, one subfolder per micro-batch; a batch that
    is processed again after a restart replaces the subfolders it wrote itself.
    Output columns: ``key``, ``session_start``, ``session_end``, ``n``,
    ``n_values``, ``total``.  With ``late_dir``, rows dropped as late are kept there.
    """

    def __init__(self, key: str, order: str, time_ms: str, gap_ms: int, delay_ms: int, value: str | None,
                 state_dir: str, output_dir: str, bucket_rows: int | None = None, late_dir: str | None = None):
        self.late_dir = late_dir and late_dir.rstrip("/")
        self.key, self.order, self.time_ms, self.value = key, order, time_ms, value
        self.gap, self.delay = int(gap_ms), int(delay_ms)
        self.state_dir, self.output_dir = state_dir.rstrip("/"), output_dir.rstrip("/")
        self.bucket_rows = bucket_rows

    # -- state versions ---------------------------------------------------------------------
    def _open_path(self, batch_id: int) -> str:
        return f"{self.state_dir}/open/batch={batch_id}"

    def _meta_path(self, batch_id: int) -> str:
        return f"{self.state_dir}/meta/batch={batch_id}"

    def _previous(self, spark: SparkSession, batch_id: int) -> tuple[DataFrame, int, int]:
        if batch_id == 0:
            return spark.createDataFrame([], _OPEN_SCHEMA), _NONE, _NONE
        opened = spark.read.schema(_OPEN_SCHEMA).parquet(self._open_path(batch_id - 1))
        meta = spark.read.schema(_META_SCHEMA).parquet(self._meta_path(batch_id - 1)).first()
        return opened, meta["max_time"], meta["max_seq"]

    # -- one micro-batch --------------------------------------------------------------------
    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        carried, max_time, max_seq = self._previous(spark, batch_id)
        rows = batch.select(
            F.col(self.key).alias("key"),
            F.col(self.order).cast("long").alias("seq"),
            F.col(self.time_ms).cast("long").alias("t"),
            (F.col(self.value).cast("double") if self.value else F.lit(None).cast("double")).alias("v"),
        ).where(F.col("seq") > F.lit(max_seq))
        # One pass over the batch finds its bounds and its large keys.
        path = f"{self.state_dir}/keys/batch={batch_id}"
        rows.groupBy("key").agg(F.max("t").alias("max_time"), F.min("seq").alias("min_seq"), F.max("seq").alias("max_seq"),
                                F.count("*").alias("rows")).write.mode("overwrite").parquet(path)
        keys = spark.read.schema(_KEYS_SCHEMA).parquet(path)
        stats = keys.agg(F.max("max_time").alias("max_time"), F.min("min_seq").alias("min_seq"),
                         F.max("max_seq").alias("max_seq"), F.coalesce(F.sum("rows"), F.lit(0)).alias("rows")).first()
        width = self.bucket_rows or bucket_rows_for_range(spark, stats["min_seq"], stats["max_seq"])
        block_rows = self.bucket_rows or DEFAULT_BUCKET_ROWS
        large_ones = large_keys(keys, ["key"], block_rows, count="rows")
        rows, cut = in_blocks(rows, ["key"], "seq", block_rows, "block", large_ones)
        scanned = prefix_scan(rows, "seq", [Prefix("__m", "max", "t")], inclusive=False, bucket_rows=width,
                              distinct=True, rows=stats["rows"])
        scanned = scanned.withColumn("wm", F.greatest(F.col("__m"), F.lit(max_time)) - F.lit(self.delay)).drop("__m")
        new_max_time = max(max_time, stats["max_time"]) if stats["max_time"] is not None else max_time
        new_max_seq = max(max_seq, stats["max_seq"]) if stats["max_seq"] is not None else max_seq
        wm_end = new_max_time - self.delay

        first = F.lit(1).cast("long")
        if cut:
            scanned = stage(scanned, "watermarks")
            held = carried.groupBy(F.col("key").alias("held_key")).agg(F.max("last").alias("held_last"))
            large = scanned.where("block is not null").join(held, F.col("key").eqNullSafe(F.col("held_key")), "left").drop("held_key")
            large = with_epochs(large, "key", "seq", "t",
                                lambda prev: F.greatest(prev, F.col("held_last")) + F.lit(self.gap - 1) <= F.col("wm"),
                                bucket_rows=self.bucket_rows, hot_keys=large_ones)
            scanned = scanned.where("block is null").withColumn(EPOCH, first).unionByName(large.drop("held_last"))
        else:
            scanned = scanned.withColumn(EPOCH, first)
        data = scanned.select("key", EPOCH, F.lit(1).alias("kind"), "seq", "t", "wm", "v",
                              *[F.lit(None).cast(t).alias(c) for c, t in
                                (("s_start", "long"), ("s_last", "long"), ("s_n", "long"), ("s_nv", "long"),
                                 ("s_total", "double"), ("s_number", "long"))])
        seeds = carried.select("key", first.alias(EPOCH), F.lit(0).alias("kind"), F.lit(None).cast("long").alias("seq"),
                               F.lit(None).cast("long").alias("t"), F.lit(None).cast("long").alias("wm"),
                               F.lit(None).cast("double").alias("v"),
                               F.col("start").alias("s_start"), F.col("last").alias("s_last"),
                               F.col("n").alias("s_n"), F.col("n_values").alias("s_nv"),
                               F.col("total").alias("s_total"), F.col("number").alias("s_number"))
        merged = (deal_rows(data.unionByName(seeds).withColumn("wm_end", F.lit(wm_end)), stats["rows"], "key", EPOCH)
                  .sortWithinPartitions("key", EPOCH, "kind", "seq")
                  .mapInPandas(_stream_machine(self.gap), _OUT_SCHEMA))
        path = f"{self.state_dir}/result/batch={batch_id}"
        merged.write.mode("overwrite").parquet(path)
        result = spark.read.parquet(path)
        (result.where("status = 'closed'").drop("status")
               .write.mode("overwrite").parquet(f"{self.output_dir}/batch={batch_id}"))
        if self.late_dir:
            (result.where("status = 'late'").select("key", F.col("number").alias("seq"), F.col("start").alias("time"))
                   .write.mode("overwrite").parquet(f"{self.late_dir}/batch={batch_id}"))
        (result.where("status = 'open'").drop("status")
               .write.mode("overwrite").parquet(self._open_path(batch_id)))
        (spark.createDataFrame([(new_max_time, new_max_seq)], _META_SCHEMA)
              .write.mode("overwrite").parquet(self._meta_path(batch_id)))

    # -- running ----------------------------------------------------------------------------
    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True,
              processing_time: str | None = None) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime=processing_time or "1 second")
        return writer.start()

    def last_batch(self, spark: SparkSession) -> int | None:
        """The id of the newest processed micro-batch (from the state folder's listing)."""
        return latest_batch_id(spark, f"{self.state_dir}/meta")

    def flush(self, spark: SparkSession) -> None:
        """End of a finite input: emit the sessions still open after the last micro-batch."""
        last = self.last_batch(spark)
        if last is None:
            return
        opened = spark.read.schema(_OPEN_SCHEMA).parquet(self._open_path(last))
        opened.write.mode("overwrite").parquet(f"{self.output_dir}/batch=-1")

    def late_rows(self, spark: SparkSession) -> DataFrame:
        """``key``, ``seq`` and ``time`` (ms) of the rows dropped as late."""
        return spark.read.schema("key string, seq long, time long").parquet(self.late_dir)

    def results(self, spark: SparkSession) -> DataFrame:
        out = spark.read.schema(_OPEN_SCHEMA).parquet(self.output_dir)
        total = F.when(F.col("n_values") > 0, F.col("total"))
        return out.select(
            F.col("key").alias(self.key),
            F.timestamp_millis("start").alias("session_start"),
            F.timestamp_millis(F.col("last") + F.lit(self.gap)).alias("session_end"),
            "n", "n_values", total.alias("total"),
        )

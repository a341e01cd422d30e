"""Running totals, groups of ``n`` rows and expiring alerts per key on a stream, one micro-batch at a time.

Each micro-batch is a table for the batch operators, so a key with many rows is
split over tasks just as in a batch job.  Between batches a key carries one row:
its total, or its count of full groups and the fewer than ``n`` rows that wait
for the next one or the next alert.  ``order`` is the arrival position over all keys; rows at or
below the largest position of earlier batches are redelivered copies.

Every write is named after the batch and replaced when the batch runs again, so
a query restarted from its checkpoint gives each result once.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.operators.expiry import buffered_hits
from tidepool.operators.running import running_sum
from tidepool.operators.scan import positions


class _KeyedStream:
    """``state_dir`` and ``output_dir`` are folders on shared storage that only this query uses."""

    state_schema: str
    output_schema: str
    value_type = "long"

    def __init__(self, key: str, order: str, value: str, state_dir: str, output_dir: str, bucket_rows: int | None = None):
        self.key, self.order, self.value = key, order, value
        self.state_dir, self.output_dir = state_dir.rstrip("/"), output_dir.rstrip("/")
        self.bucket_rows = bucket_rows

    def _step(self, rows: DataFrame, carried: DataFrame, batch_id: int) -> DataFrame:
        """Write the batch's results and return the next state."""
        raise NotImplementedError

    def _columns(self) -> list[Column]:
        return [F.col(self.key).cast("string").alias("key"), F.col(self.order).cast("long").alias("seq"),
                F.col(self.value).cast(self.value_type).alias("value")]

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id:
            carried = spark.read.schema(self.state_schema).parquet(f"{self.state_dir}/carried/batch={batch_id - 1}")
        else:
            carried = spark.createDataFrame([], self.state_schema)
        rows = batch.select(*self._columns())
        seen = carried.agg(F.max("last")).first()[0]
        if seen is not None:
            rows = rows.where(F.col("seq") > F.lit(seen))
        self._step(rows, carried, batch_id).write.mode("overwrite").parquet(f"{self.state_dir}/carried/batch={batch_id}")

    def _write(self, spark: SparkSession, df: DataFrame, batch_id: int) -> DataFrame:
        path = f"{self.output_dir}/batch={batch_id}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(self.output_schema).parquet(path)

    def start(self, stream: DataFrame, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
        """Run over what is there and stop, or every ``processing_time``."""
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return writer.trigger(**({"processingTime": processing_time} if processing_time else {"availableNow": True})).start()

    def results(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.output_schema).parquet(self.output_dir)


class RunningSumStream(_KeyedStream):
    """``key, seq, total``: the 64-bit total of the key's values up to each row (null before the first value)."""

    state_schema = output_schema = "key string, last long, total long"

    def _step(self, rows: DataFrame, carried: DataFrame, batch_id: int) -> DataFrame:
        earlier = carried.select("key", F.col("last").alias("seq"), F.col("total").alias("value"), F.lit(False).alias("new"))
        rows = rows.dropDuplicates(["key", "seq"]).withColumn("new", F.lit(True)).unionByName(earlier)
        sums = running_sum(rows, ["key"], "seq", "value", "total", bucket_rows=self.bucket_rows)
        done = self._write(rows.sparkSession, sums.where("new").select("key", F.col("seq").alias("last"), "total"), batch_id)
        return carried.unionByName(done).groupBy("key").agg(
            F.max("last").alias("last"), F.max_by(F.struct("total"), "last").alias("top")).select("key", "last", "top.total")

    def results(self, spark: SparkSession) -> DataFrame:
        return super().results(spark).select("key", F.col("last").alias("seq"), "total")


class GroupStream(_KeyedStream):
    """``key, group_no, rows``: every ``n`` rows of a key in order, as an array of ``seq, value``.

    Filter the stream first to group hits only.
    """

    def __init__(self, key: str, order: str, value: str, n: int, state_dir: str, output_dir: str, bucket_rows: int | None = None,
                 value_type: str = "long"):
        if n < 1:
            raise ValueError("n must be at least 1")
        super().__init__(key, order, value, state_dir, output_dir, bucket_rows)
        self.n, self.value_type = int(n), value_type
        rows = f"rows array<struct<seq: long, value: {value_type}>>"
        self.state_schema, self.output_schema = f"key string, done long, last long, {rows}", f"key string, group_no long, {rows}"

    def _step(self, rows: DataFrame, carried: DataFrame, batch_id: int) -> DataFrame:
        spark = rows.sparkSession
        waiting = carried.select("key", F.inline("rows"))
        placed = positions(rows.unionByName(waiting), "seq", "pos", keys=["key"], bucket_rows=self.bucket_rows, distinct=True)
        groups = placed.groupBy("key", F.floor(F.col("pos") / self.n).cast("long").alias("group_no")).agg(
            F.sort_array(F.collect_list(F.struct("seq", "value"))).alias("rows"))
        path = f"{self.state_dir}/groups/batch={batch_id}"
        groups.write.mode("overwrite").parquet(path)
        groups = spark.read.schema(self.output_schema).parquet(path)

        full = F.size("rows") == self.n
        before = carried.select(F.col("key").alias("k"), "done")
        self._write(spark, groups.where(full).join(before, F.col("key").eqNullSafe(F.col("k")), "left").select(
            "key", (F.coalesce("done", F.lit(0)) + F.col("group_no") + 1).alias("group_no"), "rows"), batch_id)
        now = groups.groupBy("key").agg(
            F.count(F.when(full, 1)).alias("done"), F.max(F.element_at("rows", -1)["seq"]).alias("last"),
            F.max_by(F.when(full, F.slice("rows", 1, 0)).otherwise(F.col("rows")), "group_no").alias("rows"))
        both = carried.withColumn("turn", F.lit(0)).unionByName(now.withColumn("turn", F.lit(1)))
        return both.groupBy("key").agg(F.sum("done").alias("done"), F.max("last").alias("last"), F.max_by("rows", "turn").alias("rows"))

    def alerts(self, spark: SparkSession) -> DataFrame:
        """The groups as alerts: ``key, fired_seq, values``."""
        return self.results(spark).select("key", F.element_at("rows", -1)["seq"].alias("fired_seq"), F.col("rows.value").alias("values"))

    def windows(self, spark: SparkSession) -> DataFrame:
        """The groups as count windows with the total and maximum of their values, null if they have none."""
        values = F.array_compact("rows.value")
        total = F.aggregate(values, F.lit(0).cast("long"), lambda a, v: a + v)
        return self.results(spark).select(
            "key", F.col("group_no").alias("window_no"), F.element_at("rows", 1)["seq"].alias("first_seq"),
            F.element_at("rows", -1)["seq"].alias("last_seq"), F.when(F.size(values) > 0, total).alias("total"),
            F.array_max(values).alias("max_value"))


class SharedAlertStream(GroupStream):
    """``alert_no, fired_seq, records``: every ``n`` rows of the whole stream, which share one buffer.

    ``records`` has the columns ``carry`` (names and types) of the rows.  Filter the stream first, so that it holds hits only.
    """

    def __init__(self, order: str, carry: dict[str, str], n: int, state_dir: str, output_dir: str, bucket_rows: int | None = None):
        fields = ", ".join(f"{name}: {kind}" for name, kind in carry.items())
        super().__init__("", order, "", n, state_dir, output_dir, bucket_rows, value_type=f"struct<{fields}>")
        self.carry = list(carry)

    def _columns(self) -> list[Column]:
        return [F.lit("").alias("key"), F.col(self.order).cast("long").alias("seq"),
                F.struct(*self.carry).cast(self.value_type).alias("value")]

    def alerts(self, spark: SparkSession) -> DataFrame:
        return self.results(spark).select(
            F.col("group_no").alias("alert_no"), F.element_at("rows", -1)["seq"].alias("fired_seq"), F.col("rows.value").alias("records"))


class ExpiringAlertStream(_KeyedStream):
    """``key, fired_seq, values, first_ms, last_ms``: every ``n`` buffered hits of a key, each kept for ``ttl_ms``.

    Filter the stream first, so that it holds hits only.  Hits expire by ``time_ms``, a column of epoch
    milliseconds; such alerts equal those of the batch operator.  Without it a hit has the time at which its
    micro-batch is processed, so the alerts depend on when the stream runs.
    """

    def __init__(self, key: str, order: str, value: str, n: int, ttl_ms: int, state_dir: str, output_dir: str,
                 time_ms: str | None = None, bucket_rows: int | None = None):
        super().__init__(key, order, value, state_dir, output_dir, bucket_rows)
        self.n, self.ttl_ms, self.time_ms = int(n), int(ttl_ms), time_ms
        self.state_schema = "key string, last long, seqs array<long>, times array<long>, vals array<long>"
        self.output_schema = "key string, fired_seq long, values array<long>, first_ms long, last_ms long"

    def _columns(self) -> list[Column]:
        added = F.col(self.time_ms) if self.time_ms else F.lit(time.time_ns() // 1_000_000)
        return [*super()._columns(), added.cast("long").alias("t")]

    def _step(self, rows: DataFrame, carried: DataFrame, batch_id: int) -> DataFrame:
        spark = rows.sparkSession
        waiting = carried.select("key", F.inline(F.arrays_zip("seqs", "times", "vals"))).toDF("key", "seq", "t", "v")
        hits = rows.select("key", "seq", "t", F.col("value").alias("v")).unionByName(waiting)
        path = f"{self.state_dir}/buffers/batch={batch_id}"
        buffers = buffered_hits(hits, self.n, self.ttl_ms, bucket_rows=self.bucket_rows)
        buffers.write.mode("overwrite").parquet(path)
        buffers = spark.read.schema(buffers.schema).parquet(path)
        self._write(spark, buffers.where("fired").select(
            "key", F.element_at("seqs", -1).alias("fired_seq"), F.col("vals").alias("values"),
            F.element_at("times", 1).alias("first_ms"), F.element_at("times", -1).alias("last_ms")), batch_id)

        # A key waits with the hits after its last alert; one that ended with an alert keeps only its last position.
        final = buffers.withColumn("last", F.element_at("seqs", -1)).groupBy("key").agg(
            F.max("last").alias("last"), F.max_by(F.struct("fired", "seqs", "times", "vals"), "last").alias("top"))
        left = [F.when(F.col("top.fired"), F.slice(f"top.{c}", 1, 0)).otherwise(F.col(f"top.{c}")).alias(c) for c in ("seqs", "times", "vals")]
        now = final.select("key", "last", *left)
        gone = carried.alias("c").join(now.alias("n"), F.col("c.key").eqNullSafe(F.col("n.key")), "left_anti")
        return gone.unionByName(now)

"""Generated inputs: sequences, series, a counter source and sensor readings.

All generators are distributed: ``spark.range`` (or a Python data source
with several partitions) produces the rows in parallel, and every random
value is a pure function of ``(seed, row id)`` so the same seed gives the
same rows under any partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

_LONG_MAX = (1 << 63) - 1


def sequence(spark: SparkSession, start: int, end: int) -> DataFrame:
    """The 64-bit integers ``start..end`` with both ends included (none when start > end)."""
    if start > end:
        return spark.range(0).select(F.col("id").alias("value"))
    if end == _LONG_MAX:
        body = spark.range(start, end) if start < end else None
        last = spark.range(1).select(F.lit(end).cast("long").alias("value"))
        return last if body is None else body.select(F.col("id").alias("value")).unionByName(last)
    return spark.range(start, end + 1).select(F.col("id").alias("value"))


def series(spark: SparkSession, n: int) -> DataFrame:
    """What an iterator that increments a counter from 0 before each return yields: 1..n."""
    return spark.range(1, int(n) + 1).select(F.col("id").cast("int").alias("value"))


# ------------------------------------------------------------------------- counter source

class CounterDataSource(DataSource):
    """Counts from 0 upward.

    Options: ``count`` (required, how many values) and ``partitions`` (default 4).
    """

    @classmethod
    def name(cls) -> str:
        return "tidepool_counter"

    def schema(self) -> str:
        return "value long"

    def reader(self, schema: StructType) -> DataSourceReader:
        return _CounterReader(int(self.options["count"]), int(self.options.get("partitions", 4)))


class _Range(InputPartition):
    def __init__(self, start: int, end: int):
        super().__init__((start, end))
        self.start = start
        self.end = end


class _CounterReader(DataSourceReader):
    def __init__(self, count: int, parts: int):
        self.count = count
        self.parts = max(1, parts)

    def partitions(self):
        step = max(1, -(-self.count // self.parts))
        return [_Range(s, min(s + step, self.count)) for s in range(0, self.count, step)] or [_Range(0, 0)]

    def read(self, partition):
        for v in range(partition.start, partition.end):
            yield (v,)


def register_sources(spark: SparkSession) -> None:
    """Register the Python data sources of this module with ``spark``."""
    spark.dataSource.register(CounterDataSource)


def counter(spark: SparkSession, count: int, partitions: int | None = None) -> DataFrame:
    """The counter source read as a bounded table: 0..count-1.

    By default one partition per million values, at most one per core.
    """
    register_sources(spark)
    if partitions is None:
        partitions = max(1, min(spark.sparkContext.defaultParallelism, -(-int(count) // 1_000_000)))
    return (spark.read.format(CounterDataSource.name())
            .option("count", str(int(count))).option("partitions", str(partitions)).load())


def counter_stream(spark: SparkSession, count: int, rows_per_second: int = 1) -> DataFrame:
    """The values 0..count-1 as a paced stream.

    The pace counts from the first start, which Spark keeps in the query's
    checkpoint, so a restarted query goes on without a gap or a repeat.
    """
    rate = spark.readStream.format("rate").option("rowsPerSecond", str(int(rows_per_second))).load()
    return rate.where(F.col("value") < int(count)).select("value")


# ------------------------------------------------------------------------- sensor readings

_TWO53 = float(1 << 53)


def uniform(seed: int, row: Column, salt: int) -> Column:
    """A uniform value in (0, 1) that depends only on ``(seed, row, salt)``."""
    h = F.xxhash64(F.lit(int(seed)), row, F.lit(int(salt)))
    return (F.pmod(h, F.lit(1 << 53)).cast("double") + F.lit(0.5)) / F.lit(_TWO53)


def gaussian(seed: int, row: Column, salt: int) -> Column:
    """A standard normal value from two hashed uniforms (Box-Muller)."""
    u1 = uniform(seed, row, 2 * salt)
    u2 = uniform(seed, row, 2 * salt + 1)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def sensor_rows(ids: DataFrame, start_ms: Column | int, sensors: int = 10, seed: int = 0,
                base_sd: float = 20.0, step_ms: int = 100) -> DataFrame:
    """Sensor readings for the row ids in ``ids.id``.

    Row ``i`` is sensor ``i mod sensors + 1`` at ``start + step * i``; its
    temperature is the sensor's fixed base (normal, deviation ``base_sd``)
    plus fresh standard normal noise.
    """
    start = F.lit(int(start_ms)) if isinstance(start_ms, int) else start_ms
    i = F.col("id")
    sensor_no = F.pmod(i, F.lit(int(sensors))) + F.lit(1)
    base = gaussian(seed, sensor_no, 1) * F.lit(float(base_sd))
    noise = gaussian(seed, i, 2)
    return ids.select(
        i.alias("seq"),
        F.concat(F.lit("sensor_"), sensor_no.cast("string")).alias("sensor_id"),
        F.timestamp_millis(start + F.lit(int(step_ms)) * i).alias("ts"),
        (base + noise).alias("temperature"),
    )


def sensor_readings(spark: SparkSession, rounds: int, start_ms: int, sensors: int = 10, seed: int = 0) -> DataFrame:
    """``rounds`` rounds over ``sensors`` sensors as a bounded table."""
    return sensor_rows(spark.range(int(rounds) * int(sensors)), start_ms, sensors, seed)


def sensor_stream(spark: SparkSession, start_ms: int, sensors: int = 10, seed: int = 0,
                  rows_per_second: int = 10) -> DataFrame:
    """The same readings as a paced stream (one row per 100 ms by default)."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second)).load()
    return sensor_rows(rate.select(F.col("value").alias("id")), start_ms, sensors, seed)


def literal_rows(spark: SparkSession, values: list, label: str, value_type: str = "int") -> DataFrame:
    """A small in-memory collection as rows ``source, pos, value`` (position in the list)."""
    return spark.createDataFrame([(label, i, v) for i, v in enumerate(values)],
                                 f"source string, pos long, value {value_type}")

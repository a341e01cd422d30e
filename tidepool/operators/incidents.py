"""Incidents: runs of readings over a threshold that lie close together in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.scan import Prefix, prefix_scan
from tidepool.session import stage


def incidents(df: DataFrame, key: str, order: str, time: str, value: str, threshold, gap_ms: int, least: int,
              bucket_rows: int | None = None) -> DataFrame:
    """Per key, the runs of at least ``least`` hits (``value >= threshold``) whose neighbours are at most ``gap_ms`` apart.

    Returns ``key``, ``started`` and ``ended`` (``time`` of the first and last hit), ``hits``,
    ``peak`` (the largest hit) and ``readings``: all rows of the key from start to end, low and null ones too.
    Rows that share an ``order`` value are copies and count once; their order doesn't matter otherwise.
    Times count in whole milliseconds.

    Readings are first counted by moment.  Two prefix scans over the moments then give the
    number of readings before each one and the run of each hit, so counting what lies
    between two moments is a subtraction and a key may hold any share of all rows.
    """
    hit = F.col("v") >= F.lit(threshold)
    moments = (
        df.select(F.col(key).alias("key"), F.col(order).alias("o"), F.unix_millis(time).alias("t"), F.col(value).alias("v"))
        .dropDuplicates(["o"]).groupBy("key", "t")
        .agg(F.count("*").alias("readings"), F.count_if(hit).alias("hits"), F.max(F.when(hit, F.col("v"))).alias("peak")))
    moments = stage(moments, "moments")
    scanned = prefix_scan(
        moments, "t", [Prefix("earlier_hit", "max", F.when(F.col("hits") > 0, F.col("t"))), Prefix("before", "sum", "readings")],
        keys=["key"], inclusive=False, bucket_rows=bucket_rows)
    hits = stage(scanned.where("hits > 0").withColumn("opens", F.coalesce(F.col("t") - F.col("earlier_hit") > F.lit(int(gap_ms)), F.lit(True))), "hits")
    runs = prefix_scan(hits, "t", [Prefix("run", "count", "opens")], keys=["key"], bucket_rows=bucket_rows)
    before = F.coalesce("before", F.lit(0))
    found = runs.groupBy("key", "run").agg(
        F.min("t").alias("started"), F.max("t").alias("ended"), F.sum("hits").alias("hits"), F.max("peak").alias("peak"),
        (F.max(before + F.col("readings")) - F.min(before)).alias("readings"))
    return found.where(F.col("hits") >= least).select(
        F.col("key").alias(key), F.timestamp_millis("started").alias("started"), F.timestamp_millis("ended").alias("ended"), "hits", "peak", "readings")

"""Windows on streams with Spark's own watermark: processing-time sessions and fixed windows.

When time is the arrival time (processing time) nothing is late, so Spark's
``session_window`` and ``window`` in append mode give exactly the batch
results, each window emitted once when the watermark passes its end.  For
event time, Spark moves the watermark once per micro-batch, so rows that a
per-row watermark would drop can still be counted; use
``tidepool.streaming.sessions`` where the per-row rule must hold exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def session_sums(df: DataFrame, key: str, time_col: str, gap: str, aggs: Sequence[Column],
                 delay: str = "0 seconds") -> DataFrame:
    """Sessions per key on ``time_col`` (gap such as ``"5 seconds"``), emitted once when closed."""
    out = (df.withWatermark(time_col, delay)
             .groupBy(key, F.session_window(time_col, gap).alias("s"))
             .agg(*aggs))
    return out.select(key, F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"),
                      *[c for c in out.columns if c not in (key, "s")])


def window_sums(df: DataFrame, keys: Sequence[str], time_col: str, size: str, aggs: Sequence[Column],
                slide: str | None = None, offset: str | None = None, delay: str = "0 seconds") -> DataFrame:
    """Tumbling or sliding windows per key with a watermark; each window emitted once in append mode."""
    w = F.window(time_col, size, slide or size, offset) if offset else F.window(time_col, size, slide)
    out = df.withWatermark(time_col, delay).groupBy(*keys, w.alias("w")).agg(*aggs)
    return out.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *[c for c in out.columns if c not in (*keys, "w")])


def stamp_event_time(df: DataFrame, time_ms: str, delay: str, name: str = "event_time") -> DataFrame:
    """Add the event time (from epoch ms) and a bounded-delay watermark on it.

    Without a later window or aggregation nothing is dropped: every row,
    copies included, passes through.
    """
    return df.withColumn(name, F.timestamp_millis(F.col(time_ms))).withWatermark(name, delay)

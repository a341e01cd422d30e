"""Event time in batch: bounded-delay watermarks, fixed windows and late rows.

A bounded-out-of-orderness watermark at a row is the largest event time of
the rows *before* it in arrival order, minus a delay.  A row whose event-time
window ends (``end - 1 ms``) at or below that watermark arrives after the
window fired and is dropped.  Replaying a stream as a table, these rules are
computed exactly from an explicit arrival order column; the running maximum is
a distributed prefix scan (``tidepool.operators.scan``), so no task sees more
than one bucket of rows.

All window arithmetic is done on epoch milliseconds (``bigint``), which keeps
it exact and independent of the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.scan import Prefix, prefix_scan
from tidepool.session import stage


def epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp column."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_millis(c)


def with_watermark(
    df: DataFrame,
    order: str,
    time_ms: str,
    delay_ms: int,
    name: str = "watermark_ms",
    bucket_rows: int | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Add the watermark seen by each row: max earlier ``time_ms`` minus ``delay_ms``.

    The first row has no watermark (null).  ``order`` must be unique, or, with
    ``distinct``, rows sharing an ``order`` value are copies kept once.
    """
    out = prefix_scan(df, order, [Prefix("__wm_max", "max", time_ms)], inclusive=False, bucket_rows=bucket_rows,
                      distinct=distinct)
    return out.withColumn(name, F.col("__wm_max") - F.lit(int(delay_ms))).drop("__wm_max")


def with_parallel_watermark(
    df: DataFrame,
    order: str,
    time_ms: str,
    delay_ms: int,
    source: str,
    sources: int,
    name: str = "watermark_ms",
    bucket_rows: int | None = None,
) -> DataFrame:
    """Add the watermark of several parallel inputs: the least of their own watermarks.

    ``source`` numbers the input of each row from 0 to ``sources - 1``; ``order`` is unique over all of
    them.  An input's watermark is its largest earlier ``time_ms`` minus ``delay_ms``.  While
    an input has no earlier row there is no common watermark (null).
    """
    own = [f"__wm_{i}" for i in range(sources)]
    specs = [Prefix(c, "max", F.when(F.col(source) == i, F.col(time_ms))) for i, c in enumerate(own)]
    out = prefix_scan(df, order, specs, inclusive=False, bucket_rows=bucket_rows)
    slowest = F.array_min(F.array(*own)) if sources > 1 else F.col(own[0])
    known = F.forall(F.array(*own), lambda t: t.isNotNull())
    return out.withColumn(name, F.when(known, slowest - F.lit(int(delay_ms)))).drop(*own)


def window_starts(time_ms: Column | str, size_ms: int, slide_ms: int | None = None, offset_ms: int = 0) -> Column:
    """Array of the starts (epoch ms) of every window ``[s, s + size)`` holding ``time_ms``.

    Window starts are ``offset + k * slide`` for integer ``k``; a tumbling
    window has ``slide == size`` and gives exactly one start.
    """
    t = F.col(time_ms) if isinstance(time_ms, str) else time_ms
    slide = int(slide_ms or size_ms)
    size = int(size_ms)
    if size <= 0 or slide <= 0:
        raise ValueError("window size and slide must be positive")
    last = t - F.pmod(t - F.lit(int(offset_ms)), F.lit(slide))
    count = -(-size // slide)
    starts = [last - F.lit(i * slide) for i in range(count)]
    arr = F.array(*starts)
    if size % slide:
        arr = F.filter(arr, lambda s: s + F.lit(size) > t)
    return arr


def assign_windows(
    df: DataFrame,
    time_ms: str,
    size_ms: int,
    slide_ms: int | None = None,
    offset_ms: int = 0,
    start: str = "window_start_ms",
    end: str = "window_end_ms",
) -> DataFrame:
    """One row per (row, window holding it) with the window bounds in epoch ms."""
    slide = int(slide_ms or size_ms)
    if slide == size_ms and not (size_ms % slide):
        t = F.col(time_ms)
        s = t - F.pmod(t - F.lit(int(offset_ms)), F.lit(int(size_ms)))
        out = df.withColumn(start, s)
    else:
        out = df.withColumn(start, F.explode(window_starts(time_ms, size_ms, slide, offset_ms)))
    return out.withColumn(end, F.col(start) + F.lit(int(size_ms)))


def kept_in_window(end_ms: str = "window_end_ms", watermark: str = "watermark_ms") -> Column:
    """True when a row is on time for its window: ``end - 1 > watermark`` (or no watermark)."""
    return F.col(watermark).isNull() | ((F.col(end_ms) - F.lit(1)) > F.col(watermark))


def windowed_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    time_ms: str,
    aggs: Sequence[Column],
    size_ms: int,
    slide_ms: int | None = None,
    offset_ms: int = 0,
    watermark: str | None = "watermark_ms",
) -> DataFrame:
    """Per key and event-time window, aggregate the rows that were not late.

    Output has ``keys``, ``window_start`` and ``window_end`` (timestamps) and
    the ``aggs``.  With ``watermark=None`` every row counts (end of input
    flushes all windows, and nothing is late).
    """
    w = assign_windows(df, time_ms, size_ms, slide_ms, offset_ms)
    if watermark is not None:
        w = w.where(kept_in_window("window_end_ms", watermark))
    out = w.groupBy(*keys, "window_start_ms", "window_end_ms").agg(*aggs)
    return out.select(
        *keys,
        F.timestamp_millis("window_start_ms").alias("window_start"),
        F.timestamp_millis("window_end_ms").alias("window_end"),
        *[c for c in out.columns if c not in (*keys, "window_start_ms", "window_end_ms")],
    )


def late_rows(
    df: DataFrame,
    time_ms: str,
    size_ms: int,
    slide_ms: int | None = None,
    offset_ms: int = 0,
    watermark: str = "watermark_ms",
) -> DataFrame:
    """The rows a fixed-window job drops as late (the side output of late data).

    For tumbling windows a row is late when its only window has closed; for
    sliding windows, when every window holding it has closed.
    """
    t = F.col(time_ms)
    slide = int(slide_ms or size_ms)
    last_end = t - F.pmod(t - F.lit(int(offset_ms)), F.lit(slide)) + F.lit(int(size_ms))
    out = df.withColumn("__last_end", last_end)
    return out.where(~kept_in_window("__last_end", watermark)).drop("__last_end")


def arrival_sessions(df: DataFrame, key: str, order: str, time_col: str, gap_ms: int, value: str,
                     distinct: bool = False) -> DataFrame:
    """Gaps-and-islands sessions on a time that rises with ``order``.

    A row opens a session when the key's previous row is more than ``gap_ms``
    earlier; session ids are running counts of those openings.  Both steps are
    distributed prefix scans; the sessions are then plain aggregates.
    """
    t = F.unix_micros(F.col(time_col))
    data = df.select(key, order, time_col, value).withColumn("__t", t)
    prev = prefix_scan(data, order, [Prefix("__prev", "max", "__t")], keys=[key], inclusive=False, distinct=distinct)
    prev = stage(prev, "arrival_sessions")
    opened = prev.withColumn("__open", F.col("__prev").isNull() | (F.col("__t") - F.col("__prev") > F.lit(gap_ms * 1000)))
    ids = prefix_scan(opened, order, [Prefix("__sid", "count", "__open")], keys=[key])
    out = ids.groupBy(key, "__sid").agg(
        F.min(time_col).alias("session_start"),
        F.max(time_col).alias("__last"),
        F.count(F.lit(1)).alias("n"),
        F.sum(value).alias("total"),
    )
    return out.select(key, "session_start",
                      (F.col("__last") + F.expr(f"INTERVAL {gap_ms} MILLISECONDS")).alias("session_end"),
                      "n", "total")

"""Event-time sessions, which no closed-form column expression captures.

A session can be closed by the watermark before a late row arrives, so what a
row does depends on the sessions before it.  This runs as a small state machine
over rows in arrival order.

A key of at most 2^20 rows is replayed by one task.  To keep that sequential
pass from becoming one huge task, the rows of each larger key
are first cut into *epochs*: a row starts a new epoch when the machine's state
is provably empty before it (every session of the key has been
closed).  Epoch boundaries come from distributed prefix scans; the machine then
runs per ``(key, epoch)`` over rows streamed in sorted order through
``mapInPandas``, so memory holds the open state only, never a whole group, and
the epochs of a hot key spread over many tasks.  An epoch whose
rows provably form one session (checked by another prefix scan) is not
replayed at all but aggregated, so even a key that never pauses is handled
in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.scan import DEFAULT_BUCKET_ROWS, DETECT, Prefix, deal_rows, in_blocks, prefix_scan
from tidepool.session import stage

EPOCH = "epoch"
_NO_TIME = -(1 << 62)


def with_epochs(
    df: DataFrame,
    key: str,
    order: str,
    time_col: str,
    starts_fresh: Callable[[Column], Column],
    bucket_rows: int | None = None,
    distinct: bool = False,
    hot_keys=DETECT,
) -> DataFrame:
    """Add ``epoch``: the number of fresh starts of the key up to this row.

    ``starts_fresh(prev_max)`` receives the largest ``time_col`` among the
    key's earlier rows (null for the first row) and must be true only where no
    state can survive from those rows.
    """
    prev = prefix_scan(df, order, [Prefix("__prev_max", "max", time_col)], keys=[key], inclusive=False,
                       bucket_rows=bucket_rows, distinct=distinct, hot_keys=hot_keys)
    prev = stage(prev, "epochs")
    flagged = prev.withColumn("__fresh", F.col("__prev_max").isNull() | starts_fresh(F.col("__prev_max")))
    out = prefix_scan(flagged, order, [Prefix(EPOCH, "count", "__fresh")], keys=[key], inclusive=True,
                      bucket_rows=bucket_rows, hot_keys=hot_keys)
    return out.drop("__prev_max", "__fresh")


def run_sorted(
    df: DataFrame,
    key: str,
    order: str,
    machine: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
    schema: str,
    rows: int,
) -> DataFrame:
    """Stream each ``(key, epoch)`` group in ``order`` through ``machine``; ``df`` has at most ``rows`` rows."""
    return (
        deal_rows(df, rows, key, EPOCH)
        .sortWithinPartitions(key, EPOCH, order)
        .mapInPandas(machine, schema)
    )


# --------------------------------------------------------------------------- sessions

SESSION_SCHEMA = (
    "key string, epoch long, session_no long, session_start_ms long, session_end_ms long, last_ms long, "
    "n long, n_values long, total double"
)
SESSION_MEMBER_SCHEMA = SESSION_SCHEMA + ", member_seqs array<long>, member_times array<long>"


class SessionBook:
    """Open event-time sessions of one key, updated row by row in arrival order.

    A session is ``[start, last, n, n_values, total, number, member_seqs,
    member_times]``; it spans ``[start, last + gap)``.
    """

    def __init__(self, gap: int, members: bool = False):
        self.gap = gap
        self.members = members
        self.open: list[list] = []
        self.count = 0

    def seed(self, session: list) -> None:
        """Add a session carried over from earlier input."""
        self.open.append(session)
        self.count = max(self.count, session[5])

    def close_due(self, wm: int) -> list[list]:
        """Remove and return the sessions whose end minus 1 ms is at or below ``wm``."""
        if not self.open:
            return []
        gap = self.gap
        done = [s for s in self.open if s[1] + gap - 1 <= wm]
        if done:
            self.open = [s for s in self.open if s[1] + gap - 1 > wm]
        return done

    def add(self, seq: int, t: int, wm: int, v) -> bool:
        """Take one row seen under watermark ``wm``; False when it is dropped as late."""
        gap = self.gap
        touching = [s for s in self.open if s[0] <= t + gap and s[1] + gap >= t]
        has_v = v is not None and v == v
        if not touching:
            if t + gap - 1 <= wm:
                return False
            self.count += 1
            s = [t, t, 1, 1 if has_v else 0, v if has_v else 0.0, self.count]
            if self.members:
                s += [[seq], [t]]
            self.open.append(s)
            return True
        base = touching[0]
        for other in touching[1:]:
            base[0] = min(base[0], other[0])
            base[1] = max(base[1], other[1])
            base[2] += other[2]
            base[3] += other[3]
            base[4] += other[4]
            base[5] = min(base[5], other[5])
            if self.members:
                base[6] += other[6]
                base[7] += other[7]
        if len(touching) > 1:
            self.open = [s for s in self.open if not any(s is o for o in touching[1:])]
        base[0] = min(base[0], t)
        base[1] = max(base[1], t)
        base[2] += 1
        if has_v:
            base[3] += 1
            base[4] += v
        if self.members:
            base[6].append(seq)
            base[7].append(t)
        return True


def _session_row(key, epoch, s: list, gap: int, members: bool) -> tuple:
    row = (key, epoch, s[5], s[0], s[1] + gap, s[1], s[2], s[3], s[4] if s[3] else None)
    if members:
        pairs = sorted(zip(s[6], s[7]))
        row = row + ([p[0] for p in pairs], [p[1] for p in pairs])
    return row


def _session_machine(gap: int, members: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out: list[tuple] = []
        current = None
        book = SessionBook(gap, members)
        for pdf in batches:
            cols = [pdf[c].tolist() for c in ("key", EPOCH, "seq", "t", "wm", "v")]
            for k, e, q, t, wm, v in zip(*cols):
                if (k, e) != current:
                    if current is not None:
                        out += [_session_row(current[0], current[1], s, gap, members) for s in book.open]
                    current = (k, e)
                    book = SessionBook(gap, members)
                out += [_session_row(k, e, s, gap, members) for s in book.close_due(wm)]
                book.add(q, t, wm, v)
            if len(out) >= 4096:
                yield _frame(out, members)
                out = []
        if current is not None:
            out += [_session_row(current[0], current[1], s, gap, members) for s in book.open]
        if out:
            yield _frame(out, members)

    return run


def _frame(rows: list[tuple], members: bool) -> pd.DataFrame:
    cols = ["key", EPOCH, "session_no", "session_start_ms", "session_end_ms", "last_ms", "n", "n_values", "total"]
    if members:
        cols += ["member_seqs", "member_times"]
    return pd.DataFrame.from_records(rows, columns=cols)


def _one_session_epochs_aggregated(epochs: DataFrame, gap: int, members: bool, bucket_rows, machine,
                                   schema: str) -> DataFrame:
    """Aggregate the epochs that are one session; replay only the others.

    An epoch is one session holding all its rows when its first row is on
    time and every later row touches the single open session so far
    (``[min - gap, max + gap]``) while that session is still open.  A key that
    never pauses is such an epoch however large it is.
    """
    checked = prefix_scan(epochs, "seq", [Prefix("__hi", "max", "t"), Prefix("__lo", "min", "t")],
                          keys=["key", EPOCH], inclusive=False, bucket_rows=bucket_rows)
    hi, lo, t, w = F.col("__hi"), F.col("__lo"), F.col("t"), F.col("wm")
    ok = F.when(hi.isNull(), t + F.lit(gap - 1) > w).otherwise(
        (hi + F.lit(gap - 1) > w) & (t >= lo - F.lit(gap)) & (t <= hi + F.lit(gap)))
    checked = stage(checked.withColumn("__ok", ok).drop("__hi", "__lo"), "session_checks")

    aggs = [F.min(F.col("__ok").cast("int")).alias("__simple"), F.min("t").alias("session_start_ms"),
            F.max("t").alias("last_ms"), F.count(F.lit(1)).alias("n"), F.count("v").alias("n_values"),
            F.sum("v").alias("total")]
    if members:
        aggs.append(F.sort_array(F.collect_list(F.struct("seq", "t"))).alias("__members"))
    summary = checked.groupBy("key", EPOCH).agg(*aggs)
    simple = summary.where(F.col("__simple") == 1).select(
        "key", EPOCH, F.lit(1).cast("long").alias("session_no"), "session_start_ms",
        (F.col("last_ms") + F.lit(gap)).alias("session_end_ms"), "last_ms", "n", "n_values", "total",
        *([F.col("__members.seq").alias("member_seqs"), F.col("__members.t").alias("member_times")]
          if members else []))
    replay = checked.join(summary.where(F.col("__simple") == 0).select("key", EPOCH), ["key", EPOCH], "left_semi")
    replayed = run_sorted(replay.select("key", EPOCH, "seq", "t", "wm", "v"), "key", "seq", machine, schema, checked.count())
    return simple.unionByName(replayed)


def event_time_sessions(
    df: DataFrame,
    key: str,
    order: str,
    time_ms: str,
    gap_ms: int,
    delay_ms: int,
    value: str | None = None,
    members: bool = False,
    bucket_rows: int | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Event-time session windows with a bounded-delay watermark and late-row drop.

    Rows of a key whose times are at most ``gap_ms`` apart form a session
    ``[first, last + gap)``.  The watermark at a row is the largest earlier
    time (all keys) minus ``delay_ms``; a session closes once the watermark
    reaches its end minus 1 ms.  A row joins (and merges) the sessions still
    open that touch ``[t, t + gap]``; a row that touches none and whose own
    window ``[t, t + gap)`` has already closed is dropped.  At end of input all
    sessions close.  ``order`` must be unique, or, with ``distinct``, rows
    sharing an ``order`` value are copies kept once.

    Output: ``key`` (renamed to the input key column), ``epoch`` and
    ``session_no`` (together unique per key), ``session_start``/``session_end`` timestamps and ms, ``last_ms``,
    ``n`` rows, ``n_values`` values (neither null nor NaN) and their ``total`` (null if none);
    with ``members``, the rows' ``member_seqs`` and ``member_times`` in
    ``order``.
    """
    gap = int(gap_ms)
    prepared = df.select(
        F.col(key).alias("key"),
        F.col(order).alias("seq"),
        F.col(time_ms).cast("long").alias("t"),
        (F.nanvl(F.col(value).cast("double"), F.lit(None)) if value else F.lit(None).cast("double")).alias("v"),
    )
    from tidepool.operators.eventtime import with_watermark

    width = DEFAULT_BUCKET_ROWS if bucket_rows is None else bucket_rows
    prepared, cut = in_blocks(prepared, ["key"], "seq", width, "block")
    wm = with_watermark(prepared, "seq", "t", delay_ms, name="wm", bucket_rows=bucket_rows, distinct=distinct)
    wm = wm.withColumn("wm", F.coalesce(F.col("wm"), F.lit(_NO_TIME)))
    schema = SESSION_MEMBER_SCHEMA if members else SESSION_SCHEMA
    machine = _session_machine(gap, members)
    if cut:
        wm = stage(wm, "watermarks")
    sessions = run_sorted(wm.where("block is null").select("key", F.lit(0).cast("long").alias(EPOCH), "seq", "t", "wm", "v"),
                          "key", "seq", machine, schema, df.count())
    if cut:
        epochs = with_epochs(wm.where("block is not null").drop("block"), "key", "seq", "t",
                             lambda prev: prev + F.lit(gap - 1) <= F.col("wm"), bucket_rows=width)
        sessions = sessions.unionByName(
            _one_session_epochs_aggregated(stage(epochs, "epochs"), gap, members, bucket_rows, machine, schema))
    return sessions.select(
        F.col("key").alias(key),
        EPOCH,
        "session_no",
        F.timestamp_millis("session_start_ms").alias("session_start"),
        F.timestamp_millis("session_end_ms").alias("session_end"),
        *[c for c in sessions.columns if c not in ("key", EPOCH, "session_no")],
    )

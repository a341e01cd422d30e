"""Threshold alerts whose buffered hits expire one by one.

Which hits an alert holds depends on where the one before it ended, so a key's
hits are replayed in order.  A key larger than one task should take is cut into
blocks of consecutive hits that are replayed side by side.  For that, each
block must know the buffer it starts with:

1. Whatever happened before, the buffer at a hit is the end of one list: the
   latest ``n - 1`` hits that no later hit has expired.  A block's list follows
   from its own rows and the list of the block before.
2. So only the buffer's length is open, a number below ``n``.  Each block is replayed
   for all of them at once, which gives its last length for each first one.
3. Following these from block to block gives every block's first length.

Between blocks only lists and lengths are passed on, a few values each.  Replaying the
hits of a buffer gives the same buffer, so a buffer is handed over by putting its hits in
front of the next rows, whether these are a block or a stream's next micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.scan import DEFAULT_BUCKET_ROWS, in_blocks
from tidepool.session import stage

_FLUSH = 4096


def _replayed(rows: DataFrame, step: Callable, schema: str) -> DataFrame:
    """Pass each ``(key, block)`` in order through ``step``, a generator of output rows that is sent one hit at a time.

    ``step(key, block)`` returns ``(take, finish)``: both append to the list they are given.
    Copies, which share their ``seq``, count once.
    """
    names = [c.split(" ")[0] for c in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out: list[tuple] = []
        current = last = finish = take = None
        for frame in batches:
            for k, b, q, t, v, lead in zip(*(frame[c].tolist() for c in ("key", "block", "seq", "t", "v", "lead"))):
                if (k, b) != current:
                    if finish:
                        finish(out)
                    current, last = (k, b), None
                    take, finish = step(k, b)
                if q != last:
                    take(out, (q, t, v), lead)
                    last = q
                if len(out) >= _FLUSH:
                    yield pd.DataFrame.from_records(out, columns=names)
                    out = []
        if finish:
            finish(out)
        if out:
            yield pd.DataFrame.from_records(out, columns=names)

    return rows.repartition("key", "block").sortWithinPartitions("key", "block", "seq").mapInPandas(run, schema)


def _alerts(n: int, ttl: int) -> Callable:
    """Emit every full buffer, and what is left in it at the end of a block."""

    def step(key, block):
        buffer: list[tuple] = []

        def emit(out, fired):
            out.append((key, block, fired, *(list(c) for c in zip(*buffer))))
            buffer.clear()

        def take(out, hit, lead):
            buffer[:] = [x for x in buffer if x[1] + ttl > hit[1]]
            buffer.append(hit)
            if len(buffer) == n:
                emit(out, True)

        def finish(out):
            if buffer:
                emit(out, False)

        return take, finish

    return step


def _lists(n: int, ttl: int) -> Callable:
    """Emit a block's greatest time and the latest ``n - 1`` hits that none of its later hits has expired."""

    def step(key, block):
        latest: list[tuple] = []
        top = None

        def take(out, hit, lead):
            nonlocal top
            top = hit[1] if top is None else max(top, hit[1])
            latest[:] = ([x for x in latest if x[1] + ttl > hit[1]] + [hit])[1 - n:]

        def finish(out):
            out.append((key, block, top, *([x[i] for x in latest] for i in range(3))))

        return take, finish

    return step


def _lengths(n: int, ttl: int) -> Callable:
    """Emit the buffer's length after a block for each length before it; rows marked ``lead`` are the list it starts with."""

    def step(key, block):
        latest: list[tuple] = []
        lengths: list[int] | None = None

        def take(out, hit, lead):
            nonlocal latest, lengths
            if lead:
                latest.append(hit)
                return
            if lengths is None:
                lengths = [min(i, len(latest)) for i in range(n)]
            alive = [x[1] + ttl > hit[1] for x in latest]
            after = {m: (sum(alive[len(alive) - m:]) + 1) % n for m in set(lengths)}
            lengths = [after[m] for m in lengths]
            latest = ([x for x, a in zip(latest, alive) if a] + [hit])[1 - n:]

        def finish(out):
            out.append((key, block, lengths))

        return take, finish

    return step


def _first_buffers(rows: DataFrame, n: int, ttl: int, value_type: str) -> DataFrame:
    """The hits in the buffer at the start of each block of ``rows``, as rows of that block."""
    arrays = f"seqs array<long>, times array<long>, vals array<{value_type}>"
    columns = ["key", "block", "seq", "t", "v", "lead"]

    def lists_before(frame: pd.DataFrame) -> pd.DataFrame:
        out, latest = [], []
        for row in frame.sort_values("block").itertuples(index=False):
            out += [(row.key, row.block, *hit, True) for hit in latest]
            latest = ([x for x in latest if x[1] + ttl > row.top] + list(zip(row.seqs, row.times, row.vals)))[1 - n:]
        return pd.DataFrame.from_records(out, columns=columns)

    def lengths_before(frame: pd.DataFrame) -> pd.DataFrame:
        out, length = [], 0
        for row in frame.sort_values("block").itertuples(index=False):
            out.append((row.key, row.block, length))
            length = int(row.lengths[length])
        return pd.DataFrame.from_records(out, columns=["key", "block", "length"])

    lists = _replayed(rows, _lists(n, ttl), f"key string, block long, top long, {arrays}")
    leads = stage(lists.groupBy("key").applyInPandas(lists_before, rows.select(columns).schema), "alert-lists")
    lengths = _replayed(rows.unionByName(leads), _lengths(n, ttl), "key string, block long, lengths array<int>")
    lengths = lengths.groupBy("key").applyInPandas(lengths_before, "key string, block long, length int")
    # The buffer is the end of the list.  Both have a few rows a block, and null is a key like any other.
    found = leads.groupBy("key", "block").agg(F.sort_array(F.collect_list(F.struct("seq", "t", "v"))).alias("hits"))
    found = found.withColumn("length", F.lit(0)).unionByName(lengths.withColumn("hits", F.lit(None).cast(found.schema["hits"].dataType)))
    found = found.groupBy("key", "block").agg(F.max("length").alias("length"), F.first("hits", ignorenulls=True).alias("hits")).where("length > 0")
    return found.select("key", "block", F.inline(F.slice("hits", -F.col("length"), F.col("length"))))


def buffered_hits(hits: DataFrame, n: int, ttl: int, value_type: str = "long", bucket_rows: int | None = None) -> DataFrame:
    """Every buffer that filled up (``fired``), and those left at the end of a block.

    ``hits`` has ``key``, ``seq``, ``t`` and ``v``.  Returns ``key, block, fired, seqs, times, vals``; the last block
    of a key has its greatest ``block``.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    width = DEFAULT_BUCKET_ROWS if bucket_rows is None else bucket_rows
    rows, cut = in_blocks(hits.where("t is not null"), ["key"], "seq", width, "block")
    if cut and n > 1:
        rows = stage(rows, "alert-blocks")
        large = rows.where("block is not null").withColumn("lead", F.lit(False))
        rows = rows.unionByName(_first_buffers(large, n, ttl, value_type))
    rows = rows.withColumns({"block": F.coalesce("block", F.lit(0)), "lead": F.lit(False)})
    return _replayed(rows, _alerts(n, ttl), f"key string, block long, fired boolean, seqs array<long>, times array<long>, vals array<{value_type}>")


def expiring_alerts(
    hits: DataFrame,
    key: str,
    order: str,
    time_col: str,
    value: str,
    n: int,
    ttl: int,
    value_type: str = "long",
    bucket_rows: int | None = None,
) -> DataFrame:
    """Alerts of ``n`` buffered hits per key where each buffered hit expires.

    ``hits`` holds only the rows that count (e.g. readings at or over a
    threshold).  For each hit at time ``t`` (in ``order``): entries added at
    ``a`` with ``a + ttl <= t`` are removed, the hit is appended, and when
    ``n`` entries remain they form an alert and the buffer empties.  Entries
    left at the end never fire.  ``time_col`` is an integer time (any unit,
    the same as ``ttl``).  Hits without a time are left out, and rows of a key that share
    their ``order`` are copies of one hit.

    Output: ``key`` (as the input key column), ``fired_seq``, ``values``
    (array in order), ``first_t`` and ``last_t`` (times of the first and last
    entry).
    """
    prepared = hits.select(F.col(key).cast("string").alias("key"), F.col(order).cast("long").alias("seq"),
                           F.col(time_col).cast("long").alias("t"), F.col(value).cast(value_type).alias("v"))
    return buffered_hits(prepared, int(n), int(ttl), value_type, bucket_rows).where("fired").select(
        F.col("key").alias(key), F.element_at("seqs", -1).alias("fired_seq"), F.col("vals").alias("values"),
        F.element_at("times", 1).alias("first_t"), F.element_at("times", -1).alias("last_t"))

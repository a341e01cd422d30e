"""Prefix aggregates over rows in an explicit order, without a hot task.

A running total, a running maximum or a row position "in arrival order" is a
prefix scan.  The direct form, ``agg(...).over(Window.partitionBy(keys)
.orderBy(seq))``, puts every row of a key (or of the whole input, when there
are no keys) into one task.  Here the order column is cut into buckets of
``bucket_rows`` consecutive values (by default 2^20 for keyed scans; a scan
without keys sizes it from the range of the order column so that every core
gets a few buckets, never above 2^18):

1. each row gets ``bucket = seq div bucket_rows``;
2. a local prefix runs inside each ``(keys, bucket)`` group, which holds at
   most ``bucket_rows`` distinct order values however skewed the keys are;
3. the per-bucket totals (one row per ``(keys, bucket)``, partially
   aggregated before the shuffle) get an exclusive prefix over buckets;
4. the bucket offset is joined back and combined with the local prefix.

Only associative aggregates are supported: ``sum``, ``count``, ``max`` and
``min`` (``min``/``max`` also work on structs, which gives arg-min/arg-max).
The rows are shuffled once, by ``(keys, bucket)``; the bucket totals are
partially aggregated before their own (small) shuffle, and the join in step 4
moves only the offset table (one row per ``(keys, bucket)``), never the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_ROWS = 1 << 20
MIN_BUCKET_ROWS = 1 << 12
MAX_BUCKET_ROWS = 1 << 18
#: Rows that one task sorts, on average, however large the input is.
TASK_ROWS = 1 << 19
MAX_HOT_KEYS = 10_000
DETECT = "detect"

_BUCKET = "__scan_bucket"
_KEY = "__scan_key"


@dataclass(frozen=True)
class Prefix:
    """One prefix aggregate: output column ``name`` = ``kind`` of ``expr``."""

    name: str
    kind: str
    expr: Column | str | None = None

    def column(self) -> Column:
        if self.kind == "count":
            if self.expr is None:
                return F.lit(1).cast("long")
            e = F.col(self.expr) if isinstance(self.expr, str) else self.expr
            return F.when(e, F.lit(1)).otherwise(F.lit(0)).cast("long")
        return F.col(self.expr) if isinstance(self.expr, str) else self.expr


def _agg(kind: str, c: Column) -> Column:
    if kind in ("sum", "count"):
        return F.sum(c)
    if kind == "max":
        return F.max(c)
    if kind == "min":
        return F.min(c)
    raise ValueError(f"unsupported prefix aggregate {kind!r}")


def _combine(kind: str, offset: Column, local: Column) -> Column:
    if kind == "count":
        return F.coalesce(offset, F.lit(0)) + F.coalesce(local, F.lit(0))
    if kind == "sum":
        return F.when(offset.isNull(), local).when(local.isNull(), offset).otherwise(offset + local)
    if kind == "max":
        return F.greatest(offset, local)
    return F.least(offset, local)


def deal_rows(df: DataFrame, rows: int, *columns: str) -> DataFrame:
    """Shuffle ``df``, which has about ``rows`` rows, by ``columns`` for tasks that sort what they get.

    The number of tasks grows with the rows, so the memory of a task doesn't.
    Spark chooses it for inputs that give each core less than ``TASK_ROWS`` rows.
    """
    tasks = -(-rows // TASK_ROWS)
    if tasks <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*columns)
    return df.repartition(tasks, *columns)


def prefix_scan(
    df: DataFrame,
    order: str,
    specs: Sequence[Prefix],
    keys: Sequence[str] = (),
    inclusive: bool = True,
    bucket_rows: int | None = None,
    then: Sequence[str] = (),
    distinct: bool = False,
    hot_keys=DETECT,
    rows: int | None = None,
) -> DataFrame:
    """Add one column per spec: its aggregate over the earlier rows of the key.

    ``order`` is an integer column; ``then`` breaks its ties.  ``inclusive``
    includes the current row.  Rows that still tie are taken in an arbitrary
    order, so callers use a unique order (or ties between identical rows,
    where the choice cannot show).  ``hot_keys`` may pass the result of
    ``large_keys`` for the same rows and threshold, to skip finding the keys
    larger than one bucket again, and ``rows`` the number of rows, to skip
    counting them.  With ``distinct``, rows that share an
    ``order`` value are copies and only one of them is kept; this happens in
    the same stage as the scan, without a shuffle of its own.

    Plan: one shuffle of the rows by ``(keys, bucket)`` for the local prefix;
    the bucket totals are aggregated from the input with a map-side partial
    aggregate; only the small table of bucket offsets is joined back.
    """
    if bucket_rows is None:
        # keyed scans bucket only their large keys; a scan over all rows sizes its buckets from the order range
        bucket_rows = DEFAULT_BUCKET_ROWS if keys else auto_bucket_rows(df, order)
    if bucket_rows < 1:
        raise ValueError("bucket_rows must be positive")
    keys = list(keys)
    specs = list(specs)
    seq_bucket = F.expr(f"`{order}` div {int(bucket_rows)}")
    part = [_BUCKET]
    if keys:
        # one struct column holds the key: struct equality treats null fields as equal,
        # so null keys form their own group and the join needs no null-safe rewrite
        data = df.withColumn(_KEY, F.struct(*[F.col(k) for k in keys]))
        if isinstance(hot_keys, str) and hot_keys == DETECT:
            hot_keys = _large(data, bucket_rows, MAX_HOT_KEYS)
        data = _bucket_hot_keys(data, seq_bucket, hot_keys)
        part = [_KEY, _BUCKET] if hot_keys != [] else [_KEY]
    else:
        data = df.withColumn(_BUCKET, seq_bucket)
    pre = data.withColumns({f"__scan_v{i}": s.column() for i, s in enumerate(specs)})

    # bucket totals straight from the input, partially aggregated before their shuffle;
    # copies only matter to sums and counts, which then take one value per order value first
    base = pre
    if distinct and any(s.kind in ("sum", "count") for s in specs):
        base = pre.groupBy(*part, order).agg(
            *[F.first(f"__scan_v{i}").alias(f"__scan_v{i}") for i in range(len(specs))])
    totals = base.groupBy(*part).agg(
        *[_agg(s.kind, F.col(f"__scan_v{i}")).alias(f"__scan_t{i}") for i, s in enumerate(specs)]
    )

    data = deal_rows(pre, df.count() if rows is None else rows, *part)
    if distinct:
        w_copy = Window.partitionBy(*part, order).orderBy(order)
        data = data.withColumn("__scan_copy", F.row_number().over(w_copy)).where("__scan_copy = 1").drop("__scan_copy")

    frame_end = Window.currentRow if inclusive else -1
    w_local = Window.partitionBy(*part).orderBy(order, *then).rowsBetween(Window.unboundedPreceding, frame_end)
    local = data.withColumns(
        {f"__scan_l{i}": _agg(s.kind, F.col(f"__scan_v{i}")).over(w_local) for i, s in enumerate(specs)}
    )

    if part == [_KEY]:
        # every key is one bucket, so the local prefix is the whole one
        whole = {s.name: F.coalesce(F.col(f"__scan_l{i}"), F.lit(0)) if s.kind == "count" else F.col(f"__scan_l{i}")
                 for i, s in enumerate(specs)}
        return local.withColumns(whole).drop(
            _BUCKET, _KEY, *(f"__scan_{x}{i}" for x in "vl" for i in range(len(specs))))

    w_off = (Window.partitionBy(_KEY) if keys else Window).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *([F.col(_KEY).alias("__scan_ok")] if keys else []),
        F.col(_BUCKET).alias("__scan_ob"),
        *[_agg(s.kind, F.col(f"__scan_t{i}")).over(w_off).alias(f"__scan_o{i}") for i, s in enumerate(specs)],
    )
    cond = [local[_BUCKET] == offsets["__scan_ob"]]
    if keys:
        cond = [local[_KEY] == offsets["__scan_ok"]] + cond
    joined = local.join(offsets, on=cond, how="left")
    out = joined.withColumns(
        {s.name: _combine(s.kind, F.col(f"__scan_o{i}"), F.col(f"__scan_l{i}")) for i, s in enumerate(specs)}
    )
    drop = [_BUCKET, _KEY, "__scan_ob", "__scan_ok"]
    for i in range(len(specs)):
        drop += [f"__scan_v{i}", f"__scan_l{i}", f"__scan_o{i}"]
    return out.drop(*drop)


def large_keys(df: DataFrame, keys: Sequence[str], rows: int, limit: int | None = None, count: str | None = None) -> list | None:
    """The keys with more than ``rows`` rows (as structs), or None when there are more than ``limit``.

    One aggregate with a map-side partial count; at most ``limit`` keys reach the driver.  If ``df`` holds
    counts already, ``count`` names the column that says how many rows each of its rows stands for.
    """
    data = df.withColumn(_KEY, F.struct(*[F.col(k) for k in keys]))
    return _large(data, rows, MAX_HOT_KEYS if limit is None else limit, count)


def in_blocks(df: DataFrame, keys: Sequence[str], order: str, rows: int, name: str, hot_keys=DETECT) -> tuple[DataFrame, bool]:
    """Add the block of ``rows`` consecutive ``order`` values of each row whose key has more than ``rows`` rows.

    Rows of smaller keys have a null ``name``.  Also returns whether there is any larger key.
    ``hot_keys`` may pass the result of ``large_keys`` for the same rows.
    """
    hot = large_keys(df, keys, rows) if isinstance(hot_keys, str) and hot_keys == DETECT else hot_keys
    if hot == []:
        return df.withColumn(name, F.lit(None).cast("long")), False
    data = df.withColumn(_KEY, F.struct(*[F.col(k) for k in keys]))
    blocks = _bucket_hot_keys(data, F.expr(f"`{order}` div {int(rows)}"), hot, small=None)
    return blocks.withColumnRenamed(_BUCKET, name).drop(_KEY), True


def _bucket_hot_keys(data: DataFrame, seq_bucket: Column, hot: list | None, small: int | None = -1) -> DataFrame:
    """Cut only the ``hot`` keys, those with more rows than a bucket, into order buckets.

    Any bucket numbering that grows with the order inside a key gives the
    same result, so this choice only shapes the partitioning: a key small
    enough for one task stays one group (one offset row), a large key is cut
    into buckets of ``bucket_rows`` order values.  The large keys are found by
    one aggregate; there are at most rows / ``bucket_rows`` of them, and when
    more than ``MAX_HOT_KEYS`` exist every key is cut instead, so the table
    that is broadcast has a proven bound.
    """
    if hot is None:
        return data.withColumn(_BUCKET, seq_bucket)
    if not hot:
        return data.withColumn(_BUCKET, F.lit(small).cast("long"))
    key_type = data.schema[_KEY].dataType
    hot_df = data.sparkSession.createDataFrame([(k,) for k in hot], f"__hot_key {key_type.simpleString()}")
    hot_df = F.broadcast(hot_df.withColumn("__hot", F.lit(True)))
    marked = data.join(hot_df, data[_KEY] == hot_df["__hot_key"], "left")
    return marked.withColumn(_BUCKET, F.when(F.col("__hot"), seq_bucket).otherwise(F.lit(small).cast("long"))).drop(
        "__hot_key", "__hot")


def _large(data: DataFrame, rows: int, limit: int, count: str | None = None) -> list | None:
    counts = data.groupBy(_KEY).agg((F.sum(count) if count else F.count(F.lit(1))).alias("__n")).where(F.col("__n") > F.lit(int(rows)))
    found = counts.select(_KEY).limit(limit + 1).collect()
    return None if len(found) > limit else [r[0] for r in found]


def auto_bucket_rows(df: DataFrame, order: str) -> int:
    """A bucket width that gives every core a few buckets, within [2^12, 2^18] order values.

    Reads the range of ``order`` with one aggregate.  At the upper bound a
    group holds at most 2^18 rows and the offset table has one row per 2^18
    order values per key, so it stays small however large the input is.
    """
    lo, hi = df.agg(F.min(order), F.max(order)).first()
    return bucket_rows_for_range(df.sparkSession, lo, hi)


def bucket_rows_for_range(spark, lo: int | None, hi: int | None) -> int:
    """The bucket width for order values ``lo..hi``: a few buckets per core, within [2^12, 2^18]."""
    if lo is None or hi is None:
        return MIN_BUCKET_ROWS
    cores = spark.sparkContext.defaultParallelism
    width = -(-(int(hi) - int(lo) + 1) // (4 * max(1, cores)))
    return int(min(MAX_BUCKET_ROWS, max(MIN_BUCKET_ROWS, width)))


def positions(df: DataFrame, order: str, name: str = "pos", keys: Sequence[str] = (),
              bucket_rows: int | None = None, distinct: bool = False) -> DataFrame:
    """Zero-based position of each row in ``order`` (within ``keys``)."""
    return prefix_scan(df, order, [Prefix(name, "count")], keys=keys, inclusive=False, bucket_rows=bucket_rows,
                       distinct=distinct)

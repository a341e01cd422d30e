"""Running aggregates per key: one output row per input row.

``keyBy(k).sum(v)``, ``minBy(v)`` and ``reduce`` emit, for each record, the
aggregate of the key's records so far.  Here they are inclusive prefix scans
in an explicit arrival order (see ``tidepool.operators.scan``).  The arg-min
compares ``(value, seq)`` so the earliest record wins a tie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.scan import Prefix, prefix_scan


def running_sum(df: DataFrame, keys: Sequence[str], order: str, value: str, name: str = "running_sum",
                bucket_rows: int | None = None) -> DataFrame:
    """Sum of ``value`` (as bigint for integers) over the key's rows up to this one."""
    v = F.col(value)
    dtype = dict(df.dtypes)[value]
    if dtype in ("tinyint", "smallint", "int", "bigint"):
        v = v.cast("long")
    return prefix_scan(df, order, [Prefix(name, "sum", v)], keys=keys, bucket_rows=bucket_rows)


def running_reduce(df: DataFrame, keys: Sequence[str], order: str, value: str, how: str, name: str,
                   bucket_rows: int | None = None) -> DataFrame:
    """Running ``sum``, ``max`` or ``min`` of ``value`` per key (associative reducers)."""
    return prefix_scan(df, order, [Prefix(name, how, value)], keys=keys, bucket_rows=bucket_rows)


def running_min_by(df: DataFrame, keys: Sequence[str], order: str, value: str,
                   value_name: str = "min_value", order_name: str = "min_seq",
                   bucket_rows: int | None = None) -> DataFrame:
    """The key's record with the least ``value`` so far; earliest wins ties."""
    best = F.struct(F.col(value).alias("v"), F.col(order).alias("o"))
    out = prefix_scan(df, order, [Prefix("__best", "min", best)], keys=keys, bucket_rows=bucket_rows)
    return out.withColumns({value_name: F.col("__best.v"), order_name: F.col("__best.o")}).drop("__best")

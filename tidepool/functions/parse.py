"""Parsers for ``word number`` and ``key epoch_ms`` lines.

Both parsers are strict: a field must be an optional sign followed by
ASCII digits only and fit the target integer type.  Instead of failing the
job, a bad line is marked ``bad = true`` with null fields so that it can be
quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.tokenize import split_drop_trailing

INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# epoch milliseconds that Spark can hold as a timestamp (microseconds in a long)
_MAX_MS = 9223372036854775807 // 1000


def strict_int(text: Column, bits: int = 32) -> Column:
    """``text`` as an integer when it is sign + ASCII digits and in range, else null."""
    target = "int" if bits == 32 else "bigint"
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(target))


def parse_key_value(df: DataFrame, value: str = "value") -> DataFrame:
    """Replace the ``word number`` line column by ``key``, ``value`` (int) and ``bad``.

    The line is lower-cased, split at single spaces with trailing empty
    strings removed; field 0 is the key and field 1 a 32-bit integer;
    further fields are ignored.
    """
    fields = split_drop_trailing(F.col(value), lower=True)
    out = df.withColumns({"__kv_num": strict_int(F.get(fields, 1)), "__kv_key": F.get(fields, 0)})
    good = F.col("__kv_num").isNotNull()
    return out.select(
        *[c for c in df.columns if c != value],
        F.when(good, F.col("__kv_key")).alias("key"),
        F.col("__kv_num").alias("value"),
        (~good).alias("bad"),
    )


def parse_timed(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``key``, ``ms`` (epoch ms), ``ts``, ``tag`` and ``bad`` from a ``key epoch_ms`` line.

    Case is kept; field 1 must be a 64-bit integer (optional sign, ASCII
    digits) that is a representable instant; further fields are ignored.
    A time written in seconds is still read as milliseconds.
    """
    fields = split_drop_trailing(F.col(value))
    ms = strict_int(F.get(fields, 1), bits=64)
    ms = F.when(ms.between(-_MAX_MS, _MAX_MS), ms)
    out = df.withColumns({"__tl_ms": ms, "__tl_key": F.get(fields, 0)})
    good = F.col("__tl_ms").isNotNull()
    return out.select(
        *[c for c in df.columns],
        F.when(good, F.col("__tl_key")).alias("key"),
        F.col("__tl_ms").alias("ms"),
        F.when(good, F.timestamp_millis(F.col("__tl_ms"))).alias("ts"),
        F.when(good, F.lit(1)).alias("tag"),
        (~good).alias("bad"),
    )

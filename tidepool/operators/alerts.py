"""Threshold alerts and count windows: groups of ``n`` rows in arrival order.

Without expiry a key's alerts are fixed by position alone: the hits of the
key, numbered in arrival order, fire in consecutive groups of ``n``
(hits 1..n, n+1..2n, ...) and a low reading never resets the buffer.  So the
alert rule is a filter, a distributed position scan and a group-by whose
groups hold exactly ``n`` rows - no per-key sequential pass is needed.  The
incomplete last group is withheld, as an alert fires only when full.

Expiring buffers depend on where the previous alert ended and are in
``tidepool.operators.sequential``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.scan import positions


def _check_n(n: int) -> None:
    if n < 1:
        raise ValueError("a group needs at least one row")


def count_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    n: int,
    aggs: Sequence[Column],
    group_col: str = "group_no",
    bucket_rows: int | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Per key, consecutive groups of ``n`` rows in ``order``; full groups only.

    ``group_col`` numbers the groups from 1.  ``aggs`` run over each group's
    rows; a group holds exactly ``n`` rows, so collecting them is bounded.
    With ``distinct``, rows sharing an ``order`` value are copies kept once.
    """
    _check_n(n)
    pos = positions(df, order, "__pos", keys=keys, bucket_rows=bucket_rows, distinct=distinct)
    grouped = pos.withColumn(group_col, F.floor(F.col("__pos") / F.lit(int(n))).cast("long") + F.lit(1))
    out = grouped.groupBy(*keys, group_col).agg(F.count(F.lit(1)).alias("__size"), *aggs)
    return out.where(F.col("__size") == F.lit(int(n))).drop("__size")


def ordered_values(order: str, *fields: str) -> Column:
    """The group's ``fields`` as an array of structs sorted by ``order``."""
    return F.sort_array(F.collect_list(F.struct(F.col(order).alias("__o"), *[F.col(f) for f in fields])))


def threshold_alerts(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    threshold,
    n: int,
    carry: Sequence[str] = (),
    bucket_rows: int | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Alerts of ``n`` readings at or over ``threshold`` per key (no expiry).

    With ``keys=[]`` one buffer serves the whole stream.  Output per alert:
    ``keys``, ``alert_no`` (from 1, per key), ``fired_seq`` (order value of
    the last hit) and ``hits``: array of structs of ``value`` and ``carry``
    columns in order.  Null readings never hit.
    """
    _check_n(n)
    hits = df.where(F.col(value) >= F.lit(threshold))
    fields = list(dict.fromkeys([*carry, value]))
    out = count_groups(
        hits,
        keys,
        order,
        n,
        [F.max(order).alias("fired_seq"), ordered_values(order, *fields).alias("__hits")],
        group_col="alert_no",
        bucket_rows=bucket_rows,
        distinct=distinct,
    )
    return out.withColumn(
        "hits", F.transform("__hits", lambda h: F.struct(*[h[f].alias(f) for f in fields]))
    ).drop("__hits")

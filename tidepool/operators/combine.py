"""Running reduce with a user's own combining function.

The function takes two states and returns their combination, for many pairs at
once: each state is a dictionary of NumPy arrays, one per state column.  It must be associative:
``combine(combine(a, b), c)`` equals ``combine(a, combine(b, c))``.  Then rows need not be
folded one after the other.  Inside a batch, prefixes are built by doubling: each row is combined
with the one 1, 2, 4, ... rows before it.  Only keys larger than a bucket are cut into buckets,
which are folded side by side, and each bucket's rows are then combined with the state
of all buckets before.  The rows of all other keys are shuffled and folded once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.scan import DEFAULT_BUCKET_ROWS, in_blocks
from tidepool.session import stage

State = dict[str, np.ndarray]
Combine = Callable[[State, State], State]


def prefixes(state: State, first: np.ndarray, combine: Combine) -> State:
    """Each row's state combined with those of all rows from ``first[row]`` on, in order."""
    at, step = np.arange(len(first)), 1
    while len(at := at[at - step >= first[at]]):
        merged = combine({c: v[at - step] for c, v in state.items()}, {c: v[at] for c, v in state.items()})
        state = {c: v.copy() for c, v in state.items()}
        for c, v in merged.items():
            state[c][at] = v
        step *= 2
    return state


def _fold(by: Sequence[str], columns: Sequence[str], combine: Combine):
    """Running states of each group of rows sorted by ``by``; memory holds one batch and the last state."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, carried = None, None
        for batch in batches:
            if batch.empty:
                continue
            names = list(zip(*(batch[c] for c in by)))
            new = np.array([a != b for a, b in zip(names, [last, *names[:-1]])])
            new[0] = True
            first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
            state = prefixes({c: batch[c].to_numpy() for c in columns}, first, combine)
            if names[0] == last:
                rows = np.flatnonzero(first == 0)
                merged = combine({c: np.repeat(v, len(rows)) for c, v in carried.items()}, {c: v[rows] for c, v in state.items()})
                state = {c: np.concatenate([merged[c], v[len(rows):]]) for c, v in state.items()}
            last, carried = names[-1], {c: v[-1:] for c, v in state.items()}
            yield batch.assign(**state)

    return run


def _with_earlier(columns: Sequence[str], combine: Combine):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = np.flatnonzero(batch["__has_earlier"].to_numpy())
            earlier = {c: batch[f"__earlier_{c}"].to_numpy()[rows].astype(batch[c].dtype) for c in columns}
            merged = combine(earlier, {c: batch[c].to_numpy()[rows] for c in columns})
            for c in columns:
                values = batch[c].to_numpy().copy()
                values[rows] = merged[c]
                batch[c] = values
            yield batch.drop(columns=["__has_earlier", *(f"__earlier_{c}" for c in columns)])

    return run


def running_combine(df: DataFrame, key: str, order: str, columns: Sequence[str], combine: Combine, bucket_rows: int | None = None,
                    distinct: bool = False) -> DataFrame:
    """Replace the state ``columns`` of each row by the combination of the key's states up to and with this row.

    ``columns`` hold each row's own state at first, numbers that are never null.  ``order`` is an
    integer column, unique within a key; ``key`` is never null.  Other columns stay.  With ``distinct``,
    rows of a key that share an ``order`` value are copies and only one of them is kept, without a shuffle of its own.
    """
    rows, cut = in_blocks(df, [key], order, bucket_rows or DEFAULT_BUCKET_ROWS, "__bucket")

    def fold(rows: DataFrame, by: Sequence[str], order: str, distinct: bool = False) -> DataFrame:
        rows = rows.repartition(*by)
        if distinct:
            copy = F.row_number().over(Window.partitionBy(*by, order).orderBy(order))
            rows = rows.withColumn("__copy", copy).where("__copy = 1").drop("__copy")
        return rows.sortWithinPartitions(*by, order).mapInPandas(_fold(by, columns, combine), rows.schema)

    folded = fold(rows.where("__bucket is null").drop("__bucket"), [key], order, distinct)
    if not cut:
        return folded
    large = stage(fold(rows.where("__bucket is not null"), [key, "__bucket"], order, distinct), "folded")
    lasts = large.groupBy(key, "__bucket").agg(F.max_by(F.struct(*columns), order).alias("state")).select(key, "__bucket", "state.*")
    by_bucket = Window.partitionBy(key).orderBy("__bucket")
    earlier = fold(lasts, [key], "__bucket").select(
        key, "__bucket", F.lag(F.lit(True), 1, False).over(by_bucket).alias("__has_earlier"),
        *(F.coalesce(F.lag(c).over(by_bucket), F.lit(0)).alias(f"__earlier_{c}") for c in columns))
    joined = large.join(earlier, [key, "__bucket"])
    return folded.unionByName(joined.select(*large.columns, "__has_earlier", *(f"__earlier_{c}" for c in columns)).mapInPandas(
        _with_earlier(columns, combine), large.schema).drop("__bucket"))

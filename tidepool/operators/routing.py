"""Stateless routing: split/select by tags, union, connected maps and placement.

* ``tag``/``select_tags``: a record may carry several tags (the split of the
  splitter returns a list of output names); selecting keeps records that
  carry any of the chosen names.  ``fan_out`` writes each tagged stream to its
  own folder in one pass.
* ``union_all``/``co_map``: merging streams of one type, and mapping two
  inputs of different types with one function each into one output type.
  Neither is a join: every input row gives exactly one output row.
* ``deal``/``place``: reproducible round-robin dealing by arrival position and
  user-chosen placement; ``repartitionById`` makes the logical partition the
  physical one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.scan import positions


def tag(df: DataFrame, rules: Sequence[tuple[str, Column]], default: str | None = None, name: str = "tags") -> DataFrame:
    """Add ``name``: the names of all matching ``(name, predicate)`` rules, in rule order.

    A record matching none gets ``[default]`` (or ``[]`` without a default).
    A null predicate counts as no match.
    """
    hits = F.array_compact(F.array(*[F.when(pred, F.lit(label)) for label, pred in rules]))
    if default is not None:
        hits = F.when(F.size(hits) == 0, F.array(F.lit(default))).otherwise(hits)
    return df.withColumn(name, hits)


def select_tags(df: DataFrame, names: Sequence[str], tags: str = "tags") -> DataFrame:
    """Records that carry any of ``names``."""
    wanted = F.array(*[F.lit(n) for n in names])
    return df.where(F.arrays_overlap(F.col(tags), wanted))


def fan_out(df: DataFrame, path: str, tags: str = "tags", mode: str = "errorifexists", fmt: str = "parquet") -> None:
    """Write every tagged stream to ``path/tag=<name>`` in one pass over the data."""
    (df.withColumn("tag", F.explode(tags)).drop(tags)
       .write.mode(mode).partitionBy("tag").format(fmt).save(path))


def union_all(*frames: DataFrame) -> DataFrame:
    """Merge inputs of one schema, keeping duplicates (UNION ALL)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def co_map(left: DataFrame, right: DataFrame, left_fn, right_fn,
           left_label: str = "left", right_label: str = "right", side: str = "side") -> DataFrame:
    """Map two inputs of different types, each with its own function, into one stream.

    ``left_fn``/``right_fn`` take a DataFrame and return the shared output
    columns (same names and types).  A ``side`` column tells where a row came from.
    """
    a = left_fn(left).withColumn(side, F.lit(left_label))
    b = right_fn(right).withColumn(side, F.lit(right_label))
    return a.unionByName(b)


def deal(df: DataFrame, order: str, n: int, start: int = 0, name: str = "partition",
         bucket_rows: int | None = None) -> DataFrame:
    """Deal rows round-robin in ``order``: the i-th row (from 0) gets ``(i + start) mod n``.

    Rows tied on ``order`` (redelivered copies) keep separate places.
    """
    if n < 1:
        raise ValueError("n must be positive")
    pos = positions(df, order, "__pos", bucket_rows=bucket_rows)
    return pos.withColumn(name, F.pmod(F.col("__pos") + F.lit(int(start)), F.lit(int(n))).cast("int")).drop("__pos")


def place(df: DataFrame, n: int, partition: str = "partition") -> DataFrame:
    """Move each row to the physical partition named by its ``partition`` column."""
    return df.repartitionById(int(n), F.col(partition))


def shard_filter(df: DataFrame, value: str, shard: str, modulus: int = 2) -> DataFrame:
    """Keep rows whose ``value % modulus`` (sign of the dividend) equals their shard."""
    return df.where((F.col(value) % F.lit(int(modulus))) == F.col(shard))


def task_parity_flat_map(df: DataFrame, value: str, tasks: int = 2, name: str = "task") -> DataFrame:
    """Physical form of the shard filter: each task emits ``(task, value)`` for values whose
    ``value % 2`` (sign of the dividend) equals its own partition index.

    Rows are first dealt round-robin over ``tasks`` partitions, so the result
    depends on placement; ``deal`` plus ``shard_filter`` is the reproducible form.
    """
    import numpy as np
    import pandas as pd

    def run(batches):
        from pyspark import TaskContext

        task = TaskContext.get().partitionId()
        for pdf in batches:
            v = pdf[value]
            keep = v[v.notna() & (np.fmod(v.fillna(0), 2) == task)]
            yield pd.DataFrame({name: np.full(len(keep), task, dtype="int32"), value: keep.astype("int64").to_numpy()})

    return df.select(value).repartition(int(tasks)).mapInPandas(run, f"{name} int, {value} long")

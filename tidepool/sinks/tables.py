"""Correcting rows of a published Parquet table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidepool.session import stage


def publish(rows: DataFrame, path: str, partition: str) -> None:
    """Write a new table at ``path``, in one folder for each value of ``partition``."""
    rows.hint("rebalance", partition).write.mode("errorifexists").partitionBy(partition).parquet(path)


def replace_rows(path: str, rows: DataFrame, keys: Sequence[str], partition: str) -> None:
    """Put ``rows`` into the table at ``path`` in place of those with the same ``keys``, adding new ones.

    Only partitions that receive a row are written again, with their other rows as
    they are.  ``rows`` has the table's columns, unique and non-null ``keys``, and each row's
    ``partition`` follows from its keys.  Doing it twice changes nothing more.
    """
    table = rows.sparkSession.read.parquet(path)
    touched = table.join(rows.select(partition).distinct(), partition, "left_semi")
    kept = touched.join(rows.select(*keys), list(keys), "left_anti")
    # The new partitions are complete on storage before they take the place of those they were read from.
    changed = stage(kept.unionByName(rows.select(*kept.columns)), "replaced-rows")
    (changed.hint("rebalance", partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))

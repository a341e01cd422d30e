"""Inserting rows into a database table over JDBC.

Spark opens one connection per task and runs plain ``INSERT`` statements
(no upsert, no de-duplication), so re-running appends again: delivery is at
least once.  Connection settings are always arguments, never constants.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def insert_rows(df: DataFrame, url: str, table: str, user: str | None = None, password: str | None = None,
                driver: str | None = None, batch_size: int = 1000, tasks: int | None = None,
                extra: Mapping[str, str] | None = None) -> None:
    """Append every row of ``df`` to ``table`` (columns matched by name)."""
    props = {"batchsize": str(batch_size)}
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver:
        props["driver"] = driver
    if tasks:
        props["numPartitions"] = str(tasks)
    props.update(extra or {})
    df.write.jdbc(url, table, mode="append", properties=props)

"""Running streaming queries to completion and replaying tables as file streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def run_available(start: Callable[[], StreamingQuery]) -> None:
    """Start a query (built with ``trigger(availableNow=True)``) and wait until it ends.

    There is no time limit; the query is stopped when waiting fails.
    """
    query = start()
    try:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    finally:
        query.stop()


def file_stream(spark: SparkSession, folder: str, schema, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the files that appear in ``folder`` as a stream (oldest first)."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def latest_batch_id(spark: SparkSession, folder: str) -> int | None:
    """The largest ``n`` among the ``batch=n`` subfolders of ``folder`` (a metadata listing)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    ids = [int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(path)
           if st.getPath().getName().startswith("batch=")]
    return max(ids) if ids else None

"""Text output: one record per line, a folder of files replaced on each run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_lines(df: DataFrame, line: Column | str, path: str, mode: str = "errorifexists") -> None:
    """Write one line per row (null lines skipped) into ``path``, one file per task.

    Pass ``mode="overwrite"`` to replace what ``path`` holds.
    """
    c = F.col(line) if isinstance(line, str) else line
    df.select(c.cast("string").alias("value")).where(F.col("value").isNotNull()).write.mode(mode).text(path)


def write_by_task(df: DataFrame, task: str, order: str, line: Column | str, path: str, tasks: int,
                  mode: str = "errorifexists") -> None:
    """Write lines with ``tasks`` writer tasks: row goes to task ``task``, in ``order`` within it.

    Task ``t`` writes the file ``part-0000t-...``; files of empty tasks may be absent.
    """
    c = F.col(line) if isinstance(line, str) else line
    (df.repartitionById(int(tasks), F.col(task))
       .sortWithinPartitions(order)
       .select(c.cast("string").alias("value"))
       .where(F.col("value").isNotNull())
       .write.mode(mode).text(path))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every file in ``path`` with the task number of the file that held them."""
    df = spark.read.text(path).withColumn("__file", F.col("_metadata.file_name"))
    part = F.regexp_extract("__file", r"^part-(\d+)", 1).cast("int")
    return df.select(part.alias("task"), F.col("value").alias("line"))


def labelled(line: Column, label: str | None = None) -> Column:
    """Prefix a rendered record with ``label> `` as a labelled print does."""
    return F.concat(F.lit(f"{label}> "), line) if label else line

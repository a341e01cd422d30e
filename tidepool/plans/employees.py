"""The employee load: records bound for the ``emp(name, age, dates)`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.sinks.jdbc import insert_rows
from tidepool.sources.tables import load

EMP_COLUMNS = ("name", "age", "dates")


def employee_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The rows one run inserts, unchanged: no trimming, no de-duplication."""
    return load(spark, folder, "employees").select(*EMP_COLUMNS)


def insert_employees(spark: SparkSession, folder: str, url: str, user: str | None = None,
                     password: str | None = None, table: str = "emp", tasks: int | None = None) -> None:
    """Append every employee record to ``table`` with plain inserts, one connection per task."""
    insert_rows(employee_rows(spark, folder), url, table, user=user, password=password, tasks=tasks)


def jdbc_insert_employees(spark: SparkSession, folder: str) -> DataFrame:
    """What one run into an empty ``emp`` table leaves there: every input row, as it is."""
    return employee_rows(spark, folder)


JDBC_INSERT_EMPLOYEES_SQL = "SELECT name, age, dates FROM employees"

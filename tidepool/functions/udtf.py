"""User table functions: the fallback for per-row logic that emits many rows.

Column expressions (``tidepool.functions.tokenize``) are the fast path; a
Python UDTF runs row by row in a Python worker and suits user logic that no
expression can state.  ``RawTokens`` is the raw tokeniser written that way,
usable from SQL as ``SELECT * FROM lines, LATERAL raw_tokens(value)``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import udtf


@udtf(returnType="pos int, token string")
class RawTokens:
    """Tokens split at single spaces, case kept, only trailing empty tokens removed."""

    def eval(self, value: str | None):
        if value is None:
            return
        if value == "":
            yield 0, ""
            return
        parts = value.split(" ")
        while parts and parts[-1] == "":
            parts.pop()
        for i, token in enumerate(parts):
            yield i, token


def register(spark: SparkSession) -> None:
    """Make the table functions callable from SQL."""
    spark.udtf.register("raw_tokens", RawTokens)

"""Jobs over ``kv_lines``: ``word number`` lines, running and final aggregates per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.parse import parse_key_value
from tidepool.operators.running import running_min_by, running_sum
from tidepool.operators.wordcount import tuple_lines
from tidepool.sources.tables import load


def parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Every key/value line parsed, bad lines marked."""
    return parse_key_value(load(spark, folder, "kv_lines"))


def good(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that parse: ``seq, key, value``."""
    return parsed(spark, folder).where(~F.col("bad")).select("seq", "key", "value")


def parse_key_value_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line parsed to lower-cased key and 32-bit value; bad lines marked."""
    return parsed(spark, folder).select("seq", "key", "value", "bad")


def key_value_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that do not parse, with their position (the quarantine)."""
    df = load(spark, folder, "kv_lines")
    return parse_key_value(df.withColumn("line", F.col("value"))).where("bad").select("seq", "line")


def running_min_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per good line, its key's record with the least value so far (earliest wins ties)."""
    return running_min_by(good(spark, folder), ["key"], "seq", "value").select("seq", "key", "min_value", "min_seq")


def running_sum_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per good line, the running 64-bit total of its key."""
    return running_sum(good(spark, folder), ["key"], "seq", "value").select("seq", "key", "running_sum")


def grouped_sum_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Final 64-bit sum and count of values per key."""
    return good(spark, folder).groupBy("key").agg(
        F.sum(F.col("value").cast("long")).alias("total"), F.count(F.lit(1)).alias("n"))


def labelled_result_lines(spark: SparkSession, folder: str, label: str | None = None) -> DataFrame:
    """Running arg-min results rendered like a print: ``label> (key,min_value)``."""
    res = running_min_by_key(spark, folder)
    return res.select("seq", tuple_lines("key", "min_value", label=label).alias("line"))


# ----------------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect): the strict line parser and the per-key aggregates.

_PARSED = r"""
WITH f AS (
  SELECT seq,
         CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(lower(value), ' '), ' ') END AS parts
  FROM kv_lines
),
p AS (
  SELECT seq, parts[1] AS k,
         CASE WHEN len(parts) >= 2 AND regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS INTEGER) END AS v
  FROM f
),
parsed AS (SELECT seq, CASE WHEN v IS NOT NULL THEN k END AS key, v AS value, v IS NULL AS bad FROM p),
good AS (SELECT seq, key, value FROM parsed WHERE NOT bad)
"""

PARSE_KEY_VALUE_LINES_SQL = _PARSED + "SELECT seq, key, value, bad FROM parsed"

_RUNNING_MIN = _PARSED + """,
m AS (
  SELECT seq, key, min(struct_pack(v := value, s := seq)) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING) AS best
  FROM good
)
"""

RUNNING_MIN_BY_KEY_SQL = _RUNNING_MIN + "SELECT seq, key, best.v AS min_value, best.s AS min_seq FROM m"

LABELLED_RESULT_LINES_SQL = _RUNNING_MIN + "SELECT seq, '(' || key || ',' || best.v::VARCHAR || ')' AS line FROM m"

RUNNING_SUM_BY_KEY_SQL = _PARSED + """
SELECT seq, key, (sum(value) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING))::BIGINT AS running_sum
FROM good
"""

KEY_VALUE_QUARANTINE_SQL = _PARSED + """
SELECT p.seq, k.value AS line FROM parsed p JOIN kv_lines k ON p.seq = k.seq WHERE p.bad
"""

GROUPED_SUM_BY_KEY_SQL = _PARSED + "SELECT key, sum(value)::BIGINT AS total, count(*) AS n FROM good GROUP BY key"

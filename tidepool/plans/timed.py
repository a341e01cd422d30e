"""Jobs over ``timed_lines``: raw ``key epoch_ms`` lines of a socket stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.parse import parse_timed
from tidepool.operators import eventtime as et
from tidepool.operators.sequential import event_time_sessions
from tidepool.sources.tables import load

WATERMARK_DELAY_MS = 1000


def parsed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every timed line parsed, bad lines marked."""
    return parse_timed(load(spark, folder, "timed_lines"))


def parse_timed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line parsed to key, event time and the constant tag 1; bad lines marked."""
    return parsed_lines(spark, folder).select("seq", "key", "ts", "tag", "bad")


def timed_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The lines the parser rejects, with their position and text, for inspection."""
    return parsed_lines(spark, folder).where("bad").select("seq", F.col("value").alias("line"))


def good_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The timed lines that parse: ``seq, key, ms, ts``."""
    return parsed_lines(spark, folder).where(~F.col("bad")).select("seq", "key", "ms", "ts")


def event_time_window_max(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, 2 s tumbling event-time windows (1 s delay): line count and latest time."""
    wm = et.with_watermark(good_lines(spark, folder), "seq", "ms", WATERMARK_DELAY_MS)
    return et.windowed_aggregate(wm, ["key"], "ms", [F.count(F.lit(1)).alias("n"), F.max("ts").alias("max_ts")], 2000)


def timed_line_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, event-time sessions with a 5 s gap and 1 s watermark delay."""
    s = event_time_sessions(good_lines(spark, folder), "key", "seq", "ms", 5000, WATERMARK_DELAY_MS)
    return s.select("key", "session_start", "session_end", "n")


# ----------------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect).

_PARSED = r"""
WITH f AS (
  SELECT seq,
         CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS parts
  FROM timed_lines
),
p AS (
  SELECT seq, parts[1] AS k,
         CASE WHEN len(parts) >= 2 AND regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END AS ms0
  FROM f
),
parsed AS (
  SELECT seq, CASE WHEN abs(ms0) <= 9223372036854775 THEN ms0 END AS ms, k FROM p
)
"""

PARSE_TIMED_LINES_SQL = _PARSED + """
SELECT seq, CASE WHEN ms IS NOT NULL THEN k END AS key, make_timestamp(ms * 1000) AS ts,
       CASE WHEN ms IS NOT NULL THEN 1 END AS tag, ms IS NULL AS bad
FROM parsed
"""

TIMED_LINE_QUARANTINE_SQL = _PARSED + """
SELECT p.seq, l.value AS line FROM parsed p JOIN timed_lines l ON p.seq = l.seq WHERE p.ms IS NULL
"""

EVENT_TIME_WINDOW_MAX_SQL = _PARSED + """,
w AS (
  SELECT seq, k AS key, ms,
         max(ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS wm,
         ms - (((ms % 2000) + 2000) % 2000) AS ws
  FROM parsed WHERE ms IS NOT NULL
)
SELECT key, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 2000) * 1000) AS window_end,
       count(*) AS n, make_timestamp(max(ms) * 1000) AS max_ts
FROM w WHERE wm IS NULL OR ws + 2000 - 1 > wm
GROUP BY key, ws
"""

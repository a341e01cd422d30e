"""Jobs over ``gauge_readings``: threshold alerts, count windows, window maxima.

``seq`` is the arrival position; redelivered rows repeat the whole row and are
kept once.  The alert rule: readings at or over a
threshold are buffered per key and every ``n`` buffered readings fire one
alert; lower readings never reset the buffer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import eventtime as et
from tidepool.operators.alerts import count_groups, threshold_alerts
from tidepool.operators.expiry import expiring_alerts
from tidepool.operators.incidents import incidents
from tidepool.session import new_work_dir
from tidepool.sinks.search import FolderBulkTransport, index_actions, index_content, send_bulk
from tidepool.sources.tables import load

THRESHOLD = 400
ALERT_SIZE = 3
TTL_MS = 5000


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """Gauge readings as delivered; jobs keep each ``seq`` once inside their first scan."""
    return load(spark, folder, "gauge_readings").select("seq", "key", "value", "ts")


def keyed_alerts(df: DataFrame, threshold: int = THRESHOLD, n: int = ALERT_SIZE) -> DataFrame:
    """Keyed alerts of ``n`` readings at or over ``threshold`` as ``key, fired_seq, values``."""
    a = threshold_alerts(df, ["key"], "seq", "value", threshold, n, distinct=True)
    return a.select("key", "fired_seq", F.transform("hits", lambda h: h["value"]).alias("values"))


def threshold_alerts_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, an alert for every 3 readings at or over 400 (no expiry)."""
    return keyed_alerts(readings(spark, folder))


def threshold_alerts_checkpointed(spark: SparkSession, folder: str) -> DataFrame:
    """One buffer across all keys: every 3 readings at or over 400 fire an alert."""
    a = threshold_alerts(readings(spark, folder), [], "seq", "value", THRESHOLD, ALERT_SIZE, carry=["key"],
                         distinct=True)
    records = F.transform("hits", lambda h: F.struct(h["key"].alias("key"), h["value"].alias("value")))
    return a.select("alert_no", "fired_seq", records.alias("records"))


def threshold_alerts_keyed_ttl(spark: SparkSession, folder: str, ttl_ms: int = TTL_MS) -> DataFrame:
    """Per key, alerts of 3 buffered hits where each hit expires 5 s (of ``ts``) after it was added."""
    hits = readings(spark, folder).where(F.col("value") >= F.lit(THRESHOLD)).withColumn("__us", F.unix_micros("ts"))
    a = expiring_alerts(hits, "key", "seq", "__us", "value", ALERT_SIZE, ttl_ms * 1000)
    return a.select("key", "fired_seq", "values",
                    F.timestamp_micros("first_t").alias("first_ts"), F.timestamp_micros("last_t").alias("last_ts"))


def alert_incidents(spark: SparkSession, folder: str, gap_ms: int = TTL_MS) -> DataFrame:
    """Per key, each overload: runs of 3 or more readings at or over 400 with at most 5 s between neighbours."""
    return incidents(readings(spark, folder), "key", "seq", "ts", "value", THRESHOLD, gap_ms, ALERT_SIZE)


def count_window(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Per key, consecutive groups of 5 readings in arrival order; full groups only."""
    out = count_groups(
        readings(spark, folder), ["key"], "seq", n,
        [F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
         F.sum("value").alias("total"), F.max("value").alias("max_value")],
        group_col="window_no",
        distinct=True,
    )
    return out.select("key", "window_no", "first_seq", "last_seq", "total", "max_value")


def gauge_window_max(spark: SparkSession, folder: str) -> DataFrame:
    """Per meter and 10 s tumbling window (1 s delay): kept rows, largest value, hits at or over 400."""
    df = readings(spark, folder).withColumn("__ms", F.unix_millis("ts"))
    wm = et.with_watermark(df, "seq", "__ms", 1000, distinct=True)
    aggs = [F.count(F.lit(1)).alias("n"), F.max("value").alias("max_value"),
            F.count(F.when(F.col("value") >= F.lit(THRESHOLD), 1)).alias("hits")]
    return et.windowed_aggregate(wm, ["key"], "__ms", aggs, 10000)


def alert_documents(alerts: DataFrame, index: str) -> DataFrame:
    """One index action per alert, id = fired_seq so that a re-run overwrites."""
    src = F.to_json(F.struct(F.col("key"), F.col("values")))
    return index_actions(alerts, index, src, id_col=F.col("fired_seq"))


def alerts_to_search_index(spark: SparkSession, folder: str, index: str = "gauge_alerts") -> DataFrame:
    """The keyed alerts sent to a search index in bulk requests (to a new work folder), as the index then holds them."""
    requests = new_work_dir(spark, "alert-requests")
    send_bulk(alert_documents(threshold_alerts_keyed(spark, folder), index), FolderBulkTransport(requests)).write.format("noop").mode("overwrite").save()
    return index_content(spark, requests).select("id", "index", "source")


# ----------------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect): the alert and window rules as plain window-function SQL.

_GAUGE_ROWS = "WITH r AS (SELECT DISTINCT seq, key, value, ts FROM gauge_readings)"

THRESHOLD_ALERTS_KEYED_SQL = _GAUGE_ROWS + """,
h AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq) - 1 AS p FROM r WHERE value >= 400),
g AS (SELECT key, count(*) AS c, max(seq) AS fired_seq, list(value ORDER BY seq) AS vals FROM h GROUP BY key, p // 3)
SELECT key, fired_seq, vals AS "values" FROM g WHERE c = 3
"""

THRESHOLD_ALERTS_CHECKPOINTED_SQL = _GAUGE_ROWS + """,
h AS (SELECT *, row_number() OVER (ORDER BY seq) - 1 AS p FROM r WHERE value >= 400),
g AS (
  SELECT p // 3 + 1 AS alert_no, count(*) AS c, max(seq) AS fired_seq,
         list(struct_pack(key := key, value := value) ORDER BY seq) AS records
  FROM h GROUP BY p // 3
)
SELECT alert_no, fired_seq, records FROM g WHERE c = 3
"""

COUNT_WINDOW_SQL = _GAUGE_ROWS + """,
h AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq) - 1 AS p FROM r),
g AS (
  SELECT key, p // 5 + 1 AS window_no, count(*) AS c, min(seq) AS first_seq, max(seq) AS last_seq,
         sum(value)::BIGINT AS total, max(value) AS max_value
  FROM h GROUP BY key, p // 5
)
SELECT key, window_no, first_seq, last_seq, total, max_value FROM g WHERE c = 5
"""

GAUGE_WINDOW_MAX_SQL = _GAUGE_ROWS + """,
w AS (
  SELECT *, epoch_ms(ts) AS ms,
         max(epoch_ms(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS wm
  FROM r
),
x AS (SELECT *, ms - (((ms % 10000) + 10000) % 10000) AS ws FROM w)
SELECT key, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       count(*) AS n, max(value) AS max_value, count(*) FILTER (WHERE value >= 400) AS hits
FROM x WHERE wm IS NULL OR ws + 10000 - 1 > wm
GROUP BY key, ws
"""

ALERTS_TO_SEARCH_INDEX_SQL = _GAUGE_ROWS + """,
h AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq) - 1 AS p FROM r WHERE value >= 400),
g AS (SELECT key, count(*) AS c, max(seq) AS fired_seq, list(value ORDER BY seq) AS vals FROM h GROUP BY key, p // 3)
SELECT fired_seq::VARCHAR AS id, 'gauge_alerts' AS "index",
       to_json(struct_pack(key := key, "values" := vals)) AS source
FROM g WHERE c = 3
"""

ALERT_INCIDENTS_SQL = _GAUGE_ROWS + """,
h AS (SELECT *, coalesce(epoch_ms(ts) - lag(epoch_ms(ts)) OVER (PARTITION BY key ORDER BY ts, seq) > 5000, true) AS opens
      FROM r WHERE value >= 400),
i AS (SELECT *, sum(opens::INT) OVER (PARTITION BY key ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS run FROM h),
g AS (SELECT key, min(ts) AS started, max(ts) AS ended, count(*) AS hits, max(value) AS peak FROM i GROUP BY key, run HAVING count(*) >= 3)
SELECT g.key, started, ended, hits, peak, count(*) AS readings
FROM g JOIN r ON r.key = g.key AND r.ts BETWEEN started AND ended
GROUP BY ALL
"""

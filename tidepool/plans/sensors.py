"""Jobs over ``sensor_readings``: event-time windows, sessions, lateness, alerts.

The readings arrive as a stream delivers them: ``seq`` is the arrival
position, ``times`` the event time in epoch milliseconds.  Redelivered rows
repeat the whole row, so every job first keeps each ``seq`` once.  The
watermark follows the bounded-delay rule over arrival order, which
``tidepool.operators.eventtime`` evaluates exactly on the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import eventtime as et
from tidepool.operators.alerts import threshold_alerts
from tidepool.operators.routing import deal
from tidepool.operators.sequential import event_time_sessions
from tidepool.sources.tables import load

WATERMARK_DELAY_MS = 1000
SESSION_GAP_MS = 5000
WINDOW_MS = 6000


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """The sensor readings as delivered; jobs keep each ``seq`` once inside their first scan."""
    return load(spark, folder, "sensor_readings").select("seq", "sensor_id", "times", "temperature", "arrival_ts")


def _watermarked(spark: SparkSession, folder: str) -> DataFrame:
    return et.with_watermark(readings(spark, folder), "seq", "times", WATERMARK_DELAY_MS, distinct=True)


def _window_sums(spark: SparkSession, folder: str, slide_ms: int | None = None, offset_ms: int = 0,
                 with_max: bool = False) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("temperature").alias("total")]
    if with_max:
        aggs.append(F.max("temperature").alias("max_temperature"))
    return et.windowed_aggregate(_watermarked(spark, folder), ["sensor_id"], "times", aggs,
                                 WINDOW_MS, slide_ms, offset_ms)


def tumbling_window_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and 6 s tumbling window (1 s watermark delay): count, sum and max."""
    return _window_sums(spark, folder, with_max=True)


def tumbling_offset_window(spark: SparkSession, folder: str) -> DataFrame:
    """As tumbling_window_sum with windows shifted by 2 s: [2000, 8000), [8000, 14000), ..."""
    return _window_sums(spark, folder, offset_ms=2000)


def sliding_window(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, 6 s windows sliding every 2 s; each window drops its own late rows."""
    return _window_sums(spark, folder, slide_ms=2000)


def window_fold_events(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and 6 s tumbling window, the fold ``events-t1-t2-...`` of kept times in seq order."""
    times = F.sort_array(F.collect_list(F.struct("seq", "times")))
    out = et.windowed_aggregate(_watermarked(spark, folder), ["sensor_id"], "times",
                                [times.alias("__times")], WINDOW_MS)
    trail = F.aggregate("__times", F.lit("events"), lambda acc, x: F.concat(acc, F.lit("-"), x["times"].cast("string")))
    return out.select("sensor_id", "window_start", "window_end", trail.alias("trail"))


def late_row_drop(spark: SparkSession, folder: str) -> DataFrame:
    """The readings a 6 s tumbling window job with 1 s delay drops as late (side output)."""
    late = et.late_rows(_watermarked(spark, folder), "times", WINDOW_MS)
    return late.select("seq", "sensor_id", "times", F.timestamp_millis("watermark_ms").alias("watermark"))


def late_rows_per_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, how many readings the 6 s window job drops as late and how far behind they were.

    ``late`` counts dropped readings, ``max_lag_ms`` is the largest distance
    between the watermark a late reading met and its event time.
    """
    late = et.late_rows(_watermarked(spark, folder), "times", WINDOW_MS)
    return late.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("late"), F.max(F.col("watermark_ms") - F.col("times")).alias("max_lag_ms"))


def sensor_watermark_passthrough(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading (copies included) stamped with its event time; nothing is dropped."""
    df = load(spark, folder, "sensor_readings")
    return df.select("seq", "sensor_id", F.timestamp_millis("times").alias("event_time"), "temperature")


def _sessions(spark: SparkSession, folder: str, members: bool = False) -> DataFrame:
    return event_time_sessions(readings(spark, folder), "sensor_id", "seq", "times", SESSION_GAP_MS,
                               WATERMARK_DELAY_MS, value="temperature", members=members, distinct=True)


def sensor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Event-time sessions per sensor (5 s gap, 1 s delay, late rows dropped): count and sum."""
    s = _sessions(spark, folder)
    return s.select("sensor_id", "session_start", "session_end", "n", "total")


def session_trail_string(spark: SparkSession, folder: str) -> DataFrame:
    """Per session, the window-reduce string ``key t1--t2 0--t3 ...``.

    The reduce appends ``prev_time--time`` and then zeroes the accumulated
    time, so every middle time after the first step gains a stray ``0``.
    """
    s = _sessions(spark, folder, members=True)
    times = F.col("member_times")
    k = F.size(times)
    head = F.concat(F.col("sensor_id"), F.get(times, 0).cast("string"), F.lit("--"), F.get(times, 1).cast("string"))
    rest = F.aggregate(F.slice(times, 3, k), F.lit(""), lambda acc, t: F.concat(acc, F.lit("0--"), t.cast("string")))
    trail = F.when(k == 1, F.col("sensor_id")).when(k == 2, head).otherwise(F.concat(head, rest))
    return s.select("sensor_id", "session_start", trail.alias("trail"))


def sensor_session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: number of sessions, readings, longest session span and mean temperature."""
    s = _sessions(spark, folder)
    out = s.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("n").alias("readings"),
        F.max(F.col("last_ms") - F.col("session_start_ms")).alias("longest_ms"),
        F.sum("total").alias("__sum"),
        F.sum("n_values").alias("__values"),
    )
    mean = F.when(F.col("__values") > 0, F.col("__sum") / F.col("__values"))
    return out.select("sensor_id", "sessions", "readings", "longest_ms", mean.alias("mean_temperature"))


def processing_time_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, sessions by arrival time with a 5 s gap (nothing is late in processing time)."""
    df = readings(spark, folder)
    return et.arrival_sessions(df, "sensor_id", "seq", "arrival_ts", SESSION_GAP_MS, "temperature", distinct=True)


def sensor_generator(spark: SparkSession, folder: str, sensors: int = 10, seed: int = 20260301) -> DataFrame:
    """Seeded readings shaped like the table: as many rounds over ten sensors as it needs rows.

    The table fixes only the size (rounds = ceil(rows / sensors)) and the
    start instant (its smallest event time); the rows are generated.
    """
    from tidepool.sources.generated import sensor_readings

    n, start = load(spark, folder, "sensor_readings").agg(F.count(F.lit(1)), F.min("times")).first()
    rounds = -(-int(n) // sensors) if n else 0
    return sensor_readings(spark, rounds, int(start or 0), sensors=sensors, seed=seed)


def round_robin_redistribute(spark: SparkSession, folder: str, n: int = 4, start: int = 0) -> DataFrame:
    """Deal all deliveries (copies keep their places) round-robin over ``n`` partitions."""
    df = load(spark, folder, "sensor_readings").select("seq")
    dealt = deal(df, "seq", n, start)
    return dealt.repartitionById(n, F.col("partition")).select("seq", "partition")


def sensor_temperature_alerts(spark: SparkSession, folder: str, threshold: float = 30.0, n: int = 3) -> DataFrame:
    """Per sensor, an alert for every 3 readings at or above 30 degrees (no expiry); null and NaN are none."""
    a = threshold_alerts(readings(spark, folder).where("not isnan(temperature)"), ["sensor_id"], "seq", "temperature", threshold, n,
                         carry=["times"], distinct=True)
    return a.select(
        "sensor_id",
        "fired_seq",
        F.transform("hits", lambda h: h["temperature"]).alias("temperatures"),
        F.col("hits")[0]["times"].alias("first_time"),
        F.element_at("hits", -1)["times"].alias("last_time"),
    )


# ----------------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect, tables registered as views under their names).  Each states the
# same rule in plain window-function SQL over one ordered table, as an independent check.

_SENSOR_WATERMARKED = """
WITH r AS (SELECT DISTINCT seq, sensor_id, times, temperature FROM sensor_readings),
w AS (
  SELECT *, max(times) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS wm
  FROM r
)"""

TUMBLING_WINDOW_SUM_SQL = _SENSOR_WATERMARKED + """
, x AS (SELECT *, times - (((times % 6000) + 6000) % 6000) AS ws FROM w)
SELECT sensor_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 6000) * 1000) AS window_end,
       count(*) AS n, sum(temperature) AS total, max(temperature) AS max_temperature
FROM x WHERE wm IS NULL OR ws + 6000 - 1 > wm
GROUP BY sensor_id, ws
"""

TUMBLING_OFFSET_WINDOW_SQL = _SENSOR_WATERMARKED + """
, x AS (SELECT *, times - ((((times - 2000) % 6000) + 6000) % 6000) AS ws FROM w)
SELECT sensor_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 6000) * 1000) AS window_end,
       count(*) AS n, sum(temperature) AS total
FROM x WHERE wm IS NULL OR ws + 6000 - 1 > wm
GROUP BY sensor_id, ws
"""

SLIDING_WINDOW_SQL = _SENSOR_WATERMARKED + """
, x AS (SELECT *, times - (((times % 2000) + 2000) % 2000) - unnest([0, 2000, 4000]) AS ws FROM w)
SELECT sensor_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 6000) * 1000) AS window_end,
       count(*) AS n, sum(temperature) AS total
FROM x WHERE wm IS NULL OR ws + 6000 - 1 > wm
GROUP BY sensor_id, ws
"""

WINDOW_FOLD_EVENTS_SQL = _SENSOR_WATERMARKED + """
, x AS (SELECT *, times - (((times % 6000) + 6000) % 6000) AS ws FROM w)
SELECT sensor_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 6000) * 1000) AS window_end,
       'events' || string_agg('-' || times::VARCHAR, '' ORDER BY seq) AS trail
FROM x WHERE wm IS NULL OR ws + 6000 - 1 > wm
GROUP BY sensor_id, ws
"""

LATE_ROWS_PER_SENSOR_SQL = _SENSOR_WATERMARKED + """
, x AS (SELECT *, times - (((times % 6000) + 6000) % 6000) AS ws FROM w)
SELECT sensor_id, count(*) AS late, max(wm - times) AS max_lag_ms
FROM x WHERE wm IS NOT NULL AND ws + 6000 - 1 <= wm
GROUP BY sensor_id
"""

LATE_ROW_DROP_SQL = _SENSOR_WATERMARKED + """
, x AS (SELECT *, times - (((times % 6000) + 6000) % 6000) AS ws FROM w)
SELECT seq, sensor_id, times, make_timestamp(wm * 1000) AS watermark
FROM x WHERE wm IS NOT NULL AND ws + 6000 - 1 <= wm
"""

SENSOR_WATERMARK_PASSTHROUGH_SQL = """
SELECT seq, sensor_id, make_timestamp(times * 1000) AS event_time, temperature FROM sensor_readings
"""

PROCESSING_TIME_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT seq, sensor_id, epoch_us(arrival_ts) AS us, temperature FROM sensor_readings),
f AS (
  SELECT *, CASE WHEN max(us) OVER (PARTITION BY sensor_id ORDER BY seq
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL
                   OR us - max(us) OVER (PARTITION BY sensor_id ORDER BY seq
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 5000000
            THEN 1 ELSE 0 END AS opened
  FROM r
),
s AS (SELECT *, sum(opened) OVER (PARTITION BY sensor_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT sensor_id, make_timestamp(min(us)) AS session_start, make_timestamp(max(us) + 5000000) AS session_end,
       count(*) AS n, sum(temperature) AS total
FROM s GROUP BY sensor_id, sid
"""

ROUND_ROBIN_REDISTRIBUTE_SQL = """
SELECT seq, ((row_number() OVER (ORDER BY seq) - 1) % 4)::INTEGER AS partition FROM sensor_readings
"""

SENSOR_TEMPERATURE_ALERTS_SQL = """
WITH r AS (SELECT DISTINCT seq, sensor_id, times, temperature FROM sensor_readings),
h AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) - 1 AS p FROM r WHERE temperature >= 30.0),
g AS (
  SELECT sensor_id, count(*) AS c, max(seq) AS fired_seq, list(temperature ORDER BY seq) AS temperatures,
         arg_min(times, seq) AS first_time, arg_max(times, seq) AS last_time
  FROM h GROUP BY sensor_id, p // 3
)
SELECT sensor_id, fired_seq, temperatures, first_time, last_time FROM g WHERE c = 3
"""

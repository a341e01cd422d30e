"""Jobs that compare ``sensor_readings`` with what is usual, correct earlier results, or even them out.

Redelivered rows repeat the whole row, ``seq`` included; every job counts each
``seq`` once.  A sensor is its exact ``sensor_id``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.operators import eventtime as et
from tidepool.operators.combine import State, running_combine
from tidepool.operators.quantiles import exact_medians
from tidepool.operators.scan import positions
from tidepool.plans.sensors import WATERMARK_DELAY_MS, WINDOW_MS, readings
from tidepool.session import new_work_dir, stage
from tidepool.sinks.tables import publish, replace_rows

SPIKE = 5.0
INPUTS = 4
INPUT_DELAY_MS = 5000
MINUTE_MS = 60_000
LONGEST_FILL = 60


def finite(value: str) -> Column:
    """Whether a number is neither null, NaN nor infinite."""
    return F.coalesce(F.abs(F.col(value)) < F.lit(float("inf")), F.lit(False))


def sensor_spikes(spark: SparkSession, folder: str, above: float = SPIKE) -> DataFrame:
    """The readings more than ``above`` degrees over the median of their own sensor."""
    rows = stage(readings(spark, folder).drop("arrival_ts").dropDuplicates(["seq"]), "readings")
    levels = exact_medians(rows, "sensor_id", "temperature")
    spikes = rows.where("not isnan(temperature)").join(levels, "sensor_id").where(F.col("temperature") - F.col("median") > above)
    return spikes.select("seq", "sensor_id", "times", "temperature", F.col("median").alias("level"))


def window_versions(df: DataFrame) -> DataFrame:
    """Each sensor's window sums as first published, without late readings, and over all readings.

    ``df`` has the columns of the readings and ``watermark_ms``.  ``day`` names the day of the window.
    """
    on_time = et.kept_in_window()
    temperature = F.when(on_time, F.col("temperature"))
    return et.assign_windows(df, "times", WINDOW_MS).groupBy("sensor_id", "window_start_ms", "window_end_ms").agg(
        F.count_if(on_time).alias("published_n"), F.sum(temperature).alias("published_total"), F.max(temperature).alias("published_max"),
        F.count_if(~on_time).alias("late_n"), F.count("*").alias("n"), F.sum("temperature").alias("total"),
        F.max("temperature").alias("max_temperature"),
    ).select(
        "*", F.timestamp_millis("window_start_ms").alias("window_start"), F.timestamp_millis("window_end_ms").alias("window_end"),
        F.date_format(F.timestamp_millis("window_start_ms"), "yyyy-MM-dd").alias("day"))


def correct_published_windows(path: str, versions: DataFrame) -> DataFrame:
    """Put the windows with late readings into the published table at ``path``, and return them."""
    corrections = versions.where("late_n > 0")
    replace_rows(path, corrections.select("sensor_id", "window_start", "window_end", "n", "total", "max_temperature", "day"),
                 ["sensor_id", "window_start"], "day")
    return corrections


def late_window_corrections(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Publish the 6 s window sums without their late readings, then correct the windows that have any.

    The table is written to ``path``, which must not exist, or to a new work folder.  Returns the corrected
    windows beside what was published of them (0 readings and no total for a window that had only late ones).
    """
    path = path or new_work_dir(spark, "window-sums")
    watermarked = et.with_watermark(readings(spark, folder), "seq", "times", WATERMARK_DELAY_MS, distinct=True)
    versions = stage(window_versions(watermarked), "window-versions")
    publish(versions.where("published_n > 0").select(
        "sensor_id", "window_start", "window_end", F.col("published_n").alias("n"), F.col("published_total").alias("total"),
        F.col("published_max").alias("max_temperature"), "day"), path, "day")
    return correct_published_windows(path, versions).select(
        "sensor_id", "window_start", "window_end", "published_n", "published_total", "late_n", "n", "total", "max_temperature")


def parallel_late_readings(spark: SparkSession, folder: str, inputs: int = INPUTS, delay_ms: int = INPUT_DELAY_MS) -> DataFrame:
    """The readings behind the common watermark when they are dealt in turn to ``inputs`` parallel inputs."""
    rows = stage(positions(readings(spark, folder).select("seq", "sensor_id", "times"), "seq", "position", distinct=True), "positions")
    dealt = rows.withColumn("input", (F.col("position") % inputs).cast("int"))
    marked = et.with_parallel_watermark(dealt, "seq", "times", delay_ms, "input", inputs)
    return marked.where("times <= watermark_ms").select("seq", "sensor_id", "input", "times", F.timestamp_millis("watermark_ms").alias("watermark"))


def combine_moments(a: State, b: State) -> State:
    """Number, mean and summed squared distance from the mean of two sets of values together."""
    n = a["n"] + b["n"]
    share, apart = b["n"] / np.maximum(n, 1), b["mean"] - a["mean"]
    return {"n": n, "mean": a["mean"] + apart * share, "squares": a["squares"] + b["squares"] + apart**2 * a["n"] * share}


def sensor_running_stats(spark: SparkSession, folder: str, bucket_rows: int | None = None) -> DataFrame:
    """After each reading, the mean and deviation of the sensor's temperatures so far (null, NaN and infinite ones left out)."""
    counts = finite("temperature")
    own = readings(spark, folder).select(
        "seq", "sensor_id", counts.cast("long").alias("n"), F.when(counts, F.col("temperature")).otherwise(0.0).alias("mean"),
        F.lit(0.0).alias("squares"))
    folded = running_combine(own, "sensor_id", "seq", ["n", "mean", "squares"], combine_moments, bucket_rows, distinct=True)
    some = F.col("n") > 0
    return folded.select("seq", "sensor_id", "n", F.when(some, F.col("mean")).alias("mean"),
                         F.when(some, F.sqrt(F.col("squares") / F.greatest("n", F.lit(1)))).alias("deviation"))


def sensor_minute_series(spark: SparkSession, folder: str, longest_fill: int = LONGEST_FILL) -> DataFrame:
    """Per sensor one mean temperature a minute; up to ``longest_fill`` minutes without readings repeat the one before.

    A gap at the end of a sensor's readings isn't filled.
    """
    minutes = (
        readings(spark, folder).where(finite("temperature")).dropDuplicates(["seq"])
        .groupBy("sensor_id", F.expr(f"floor(times / {MINUTE_MS}D)").alias("m")).agg(F.count("*").alias("n"), F.avg("temperature").alias("temperature")))
    following = F.lead("m").over(Window.partitionBy("sensor_id").orderBy("m"))
    last = F.least(F.coalesce(following - 1, F.col("m")), F.col("m") + longest_fill)
    series = minutes.withColumn("last", last).select("*", F.explode(F.sequence("m", "last")).alias("minute"))
    filled = F.col("minute") > F.col("m")
    return series.select("sensor_id", F.timestamp_millis(F.col("minute") * MINUTE_MS).alias("minute"),
                         F.when(filled, 0).otherwise(F.col("n")).alias("n"), "temperature", filled.alias("filled"))


# ----------------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect, tables registered as views under their names).

_ROWS = "WITH r AS (SELECT DISTINCT seq, sensor_id, times, temperature FROM sensor_readings)"

SENSOR_SPIKES_SQL = _ROWS + """,
l AS (SELECT sensor_id, median(temperature) AS level FROM r WHERE temperature IS NOT NULL AND NOT isnan(temperature) GROUP BY ALL)
SELECT seq, sensor_id, times, temperature, level FROM r JOIN l USING (sensor_id)
WHERE NOT isnan(temperature) AND temperature - level > 5.0
"""

LATE_WINDOW_CORRECTIONS_SQL = _ROWS + """,
w AS (SELECT *, times - (((times % 6000) + 6000) % 6000) AS ws,
             max(times) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS wm FROM r),
x AS (SELECT *, coalesce(ws + 6000 - 1 <= wm, false) AS late FROM w)
SELECT sensor_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 6000) * 1000) AS window_end,
       count(*) FILTER (NOT late) AS published_n, sum(temperature) FILTER (NOT late) AS published_total,
       count(*) FILTER (late) AS late_n, count(*) AS n, sum(temperature) AS total, max(temperature) AS max_temperature
FROM x GROUP BY sensor_id, ws HAVING count(*) FILTER (late) > 0
"""

PARALLEL_LATE_READINGS_SQL = _ROWS + """,
p AS (SELECT *, ((row_number() OVER (ORDER BY seq) - 1) % 4)::INTEGER AS input FROM r),
m AS (SELECT *,
        max(times) FILTER (input = 0) OVER before AS t0, max(times) FILTER (input = 1) OVER before AS t1,
        max(times) FILTER (input = 2) OVER before AS t2, max(times) FILTER (input = 3) OVER before AS t3
      FROM p WINDOW before AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
w AS (SELECT *, CASE WHEN t0 + t1 + t2 + t3 IS NOT NULL THEN least(t0, t1, t2, t3) - 5000 END AS wm FROM m)
SELECT seq, sensor_id, input, times, make_timestamp(wm * 1000) AS watermark FROM w WHERE times <= wm
"""

SENSOR_RUNNING_STATS_SQL = _ROWS + """,
v AS (SELECT *, CASE WHEN isfinite(temperature) THEN temperature END AS v FROM r)
SELECT seq, sensor_id, count(v) OVER upto AS n, avg(v) OVER upto AS mean, stddev_pop(v) OVER upto AS deviation
FROM v WINDOW upto AS (PARTITION BY sensor_id ORDER BY seq ROWS UNBOUNDED PRECEDING)
"""

SENSOR_MINUTE_SERIES_SQL = _ROWS + """,
m AS (SELECT sensor_id, floor(times / 60000)::BIGINT AS m, count(*) AS n, avg(temperature) AS temperature
      FROM r WHERE isfinite(temperature) GROUP BY ALL),
g AS (SELECT *, least(coalesce(lead(m) OVER (PARTITION BY sensor_id ORDER BY m) - 1, m), m + 60) AS last FROM m),
s AS (SELECT *, unnest(range(m, last + 1)) AS minute FROM g)
SELECT sensor_id, make_timestamp(minute * 60000000) AS minute, CASE WHEN minute > m THEN 0 ELSE n END AS n, temperature, minute > m AS filled
FROM s
"""

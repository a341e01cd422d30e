"""Medians, incidents, user-defined running reduces, parallel watermarks and table corrections against plain Python."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from statistics import median

import numpy as np
import pytest

from tests.compare import rows_of_spark
from tidepool.operators import combine
from tidepool.operators.combine import running_combine
from tidepool.operators.eventtime import with_parallel_watermark
from tidepool.operators.incidents import incidents
from tidepool.operators.quantiles import exact_medians
from tidepool.plans import levels
from tidepool.session import new_work_dir
from tidepool.sinks.tables import publish, replace_rows

START = datetime(2026, 3, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("accuracy", [10_000, 50])
def test_medians(spark, accuracy):
    """One key has a third of all rows; some have an even number, equal values, or none that counts."""
    rng = random.Random(1)
    values = {"hot": [rng.gauss(0, 1) for _ in range(4001)], "even": [rng.choice([1.0, 2.0, 5.0]) for _ in range(3000)],
              "odd": [rng.uniform(-1e300, 1e300) for _ in range(2999)], "two": [1.0, 4.0], "one": [7.5], "none": []}
    rows = [(k, v) for k, own in values.items() for v in [*own, None, float("nan")]] + [(None, 1.0)]
    found = exact_medians(spark.createDataFrame(rows, "k string, v double").repartition(5), "k", "v", accuracy)
    assert {r.k: (r.median, r.n) for r in found.collect()} == {k: (median(v), len(v)) for k, v in values.items() if v}


@pytest.mark.parametrize("bucket_rows", [None, 4000])
def test_incidents(spark, bucket_rows):
    rng = random.Random(2)
    rows = [(i, rng.choice(["big", "big", "small"]), rng.choice([100, 399, 400, 900, None]), rng.randrange(0, 900_000, 500)) for i in range(900)]
    expected = set()
    for key in ("big", "small"):
        own = sorted((t, v) for _, k, v, t in rows if k == key and v and v >= 400)
        runs = [[own[0]]]
        for hit in own[1:]:
            if hit[0] - runs[-1][-1][0] > 5000:
                runs.append([])
            runs[-1].append(hit)
        for run in runs:
            first, last = run[0][0], run[-1][0]
            if len(run) >= 3:
                expected.add((key, first, last, len(run), max(v for _, v in run), sum(k == key and first <= t <= last for _, k, _, t in rows)))
    table = spark.createDataFrame([(i, k, v, START + timedelta(milliseconds=t)) for i, k, v, t in [*rows, rows[5]]], "seq long, key string, value long, ts timestamp")
    found = incidents(table, "key", "seq", "ts", "value", 400, 5000, 3, bucket_rows).selectExpr(
        "key", f"unix_millis(started) - {int(START.timestamp() * 1000)}", f"unix_millis(ended) - {int(START.timestamp() * 1000)}", "hits", "peak", "readings")
    assert len(expected) > 20 and {tuple(r) for r in found.collect()} == expected


@pytest.mark.parametrize("bucket_rows", [None, 7])
def test_running_combine_keeps_order(spark, bucket_rows):
    """Composing straight lines ``a * x + b`` modulo a prime is associative, but its order matters."""
    rng = random.Random(3)
    rows = [(i, rng.choice("xxy"), rng.randrange(1, 97), rng.randrange(97)) for i in range(500)]

    def compose(first, second):
        return {"a": first["a"] * second["a"] % 97, "b": (first["b"] * second["a"] + second["b"]) % 97}

    state, expected = {}, {}
    for i, key, a, b in rows:
        before = state.get(key, (1, 0))
        state[key] = expected[i] = (before[0] * a % 97, (before[1] * a + b) % 97)
    table = spark.createDataFrame(rows, "i long, key string, a long, b long").repartition(4)
    assert {r.i: (r.a, r.b) for r in running_combine(table, "key", "i", ["a", "b"], compose, bucket_rows).collect()} == expected


def test_running_combine_folds_small_keys_once(spark, monkeypatch):
    """Copies are dropped; only the rows of the large key are staged and combined with earlier buckets."""
    staged = []

    def stage(df, name, original=combine.stage):
        staged.append(original(df, name))
        return staged[-1]

    monkeypatch.setattr(combine, "stage", stage)
    rows = [(i, "large" if i % 2 else f"k{i % 20}", 1) for i in range(1000)]
    table = spark.createDataFrame(rows + rows[::7], "i long, key string, n long").repartition(4)
    found = running_combine(table, "key", "i", ["n"], lambda a, b: {"n": a["n"] + b["n"]}, 200, distinct=True).collect()
    assert sorted((r.i, r.key, r.n) for r in found) == [(i, k, i // 2 + 1 if k == "large" else i // 20 + 1) for i, k, _ in rows]
    assert [df.select("key").distinct().collect() for df in staged] == [[("large",)]]


def test_running_stats_shuffle_the_readings_once(spark, sf0001):
    plan = levels.sensor_running_stats(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_running_stats_of_odd_readings(spark):
    """Readings made up for the test: copies, an empty name, and temperatures that are null, NaN or infinite."""
    folder = new_work_dir(spark, "test-odd-readings")
    rows = [(0, "", None), (1, "a", 2.0), (2, "", 1.0), (3, "a", float("nan")), (4, "A", float("inf")), (5, "a", 4.0), (5, "a", 4.0), (0, "", None)]
    table = spark.createDataFrame([(q, s, q * 1000, t, START) for q, s, t in rows], "seq long, sensor_id string, times long, temperature double, arrival_ts timestamp")
    table.write.parquet(f"{folder}/some/sensor_readings.parquet")
    table.limit(0).write.parquet(f"{folder}/none/sensor_readings.parquet")
    assert sorted(map(tuple, levels.sensor_running_stats(spark, f"{folder}/some").collect())) == [
        (0, "", 0, None, None), (1, "a", 1, 2.0, 0.0), (2, "", 1, 1.0, 0.0), (3, "a", 1, 2.0, 0.0), (4, "A", 0, None, None), (5, "a", 2, 3.0, 1.0)]
    assert levels.sensor_running_stats(spark, f"{folder}/none").isEmpty()


@pytest.mark.parametrize("bucket_rows", [None, 500])
def test_running_stats_of_a_large_sensor(spark, sf0001, bucket_rows):
    expected = defaultdict(list)
    found = {r.seq: r for r in levels.sensor_running_stats(spark, sf0001, bucket_rows).collect()}
    rows = spark.read.parquet(f"{sf0001}/sensor_readings.parquet").dropDuplicates(["seq"]).orderBy("seq").collect()
    assert len(found) == len(rows)
    for r in rows:
        own = expected[r.sensor_id]
        if r.temperature is not None and np.isfinite(r.temperature):
            own.append(r.temperature)
        got = found[r.seq]
        assert got.n == len(own)
        if own:
            assert (got.mean, got.deviation) == pytest.approx((np.mean(own), np.std(own)), abs=1e-6)
        else:
            assert got.mean is None and got.deviation is None


def test_parallel_watermark_waits_for_every_input(spark):
    rows = [(0, 0, 100), (1, 0, 900), (2, 1, 50), (3, 1, 60), (4, 0, 10), (5, 1, 990), (6, 0, 5)]
    found = with_parallel_watermark(spark.createDataFrame(rows, "seq long, input int, t long"), "seq", "t", 10, "input", 2)
    assert [r.watermark_ms for r in found.orderBy("seq").collect()] == [None, None, None, 40, 50, 50, 890]


def test_replacing_rows_leaves_the_others(spark):
    path = new_work_dir(spark, "test-table")
    publish(spark.createDataFrame([(1, 10, "a"), (2, 20, "a"), (3, 30, "b")], "id long, n long, part string"), path, "part")
    untouched = {r.file for r in spark.read.parquet(path).where("part = 'b'").selectExpr("_metadata.file_path file").collect()}
    changes = spark.createDataFrame([(2, 21, "a"), (4, 40, "c")], "id long, n long, part string")
    for _ in range(2):
        replace_rows(path, changes, ["id"], "part")
        assert rows_of_spark(spark.read.parquet(path)) == rows_of_spark(
            spark.createDataFrame([(1, 10, "a"), (2, 21, "a"), (3, 30, "b"), (4, 40, "c")], "id long, n long, part string"))
    assert untouched == {r.file for r in spark.read.parquet(path).where("part = 'b'").selectExpr("_metadata.file_path file").collect()}


def test_corrected_table_is_complete(spark, sf0001):
    """After the correction the published table holds what the windows over all readings hold."""
    path = new_work_dir(spark, "test-windows")
    levels.late_window_corrections(spark, sf0001, path)
    rows = levels.readings(spark, sf0001).dropDuplicates(["seq"]).selectExpr("*", "cast(null as long) watermark_ms")
    complete = levels.window_versions(rows).select("sensor_id", "window_start", "window_end", "n", "total", "max_temperature")
    published = spark.read.parquet(path).select(complete.columns)
    assert rows_of_spark(published) == rows_of_spark(complete)

"""Sessions and expiring alerts against the row-by-row models, on built and real rows."""

import os

import pandas as pd
import pytest

from tests import models
from tests.conftest import data_root
from tidepool.operators.expiry import expiring_alerts
from tidepool.operators.sequential import event_time_sessions
from tidepool.plans import gauges, sensors, timed


def _ms(ts) -> int:
    return int(pd.Timestamp(ts).value // 1_000_000)


def _session_rows(df):
    return sorted((r[0], _ms(r.session_start), _ms(r.session_end), r.n,
                   None if r.total is None else round(r.total, 6)) for r in df.collect())


def _model_rows(out):
    return sorted((k, s, e, n, None if tot is None else round(tot, 6)) for k, s, e, n, tot in out)


def test_sessions_small_case(spark):
    # one sensor, times 1000, 2000, 7000, 12001: two sessions, exactly one gap apart merges
    df = spark.createDataFrame([(0, "sensor_1", 1000, 1.0), (1, "sensor_1", 2000, 2.0),
                                (2, "sensor_1", 7000, None), (3, "sensor_1", 12001, 4.0)],
                               "seq long, sensor_id string, times long, temperature double")
    s = event_time_sessions(df, "sensor_id", "seq", "times", 5000, 1000, value="temperature")
    assert _session_rows(s) == [("sensor_1", 1000, 12000, 3, 3.0), ("sensor_1", 12001, 17001, 1, 4.0)]


def test_sessions_late_rows_and_merges(spark):
    # made-up stream: out-of-order times, a late row that still joins an open session,
    # a late row that joins nothing, and a bridging row that merges two open sessions
    rows = [("a", 1000, 1.0), ("b", 1500, 1.0), ("a", 8000, 2.0), ("a", 4000, 3.0),
            ("b", 30000, None), ("a", 500, 5.0), ("a", 20000, 1.0), ("a", 26000, 1.0),
            ("a", 23000, 2.0), ("c", 40000, 1.0), ("a", 27000, 1.0), ("a", 1000, 9.0)]
    df = spark.createDataFrame([(i, k, t, v) for i, (k, t, v) in enumerate(rows)],
                               "seq long, sensor_id string, times long, temperature double")
    got = _session_rows(event_time_sessions(df, "sensor_id", "seq", "times", 5000, 1000,
                                            value="temperature", bucket_rows=3))
    assert got == _model_rows(models.sessions(rows, 5000, 1000))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_sensor_sessions_match_model(spark, tables):
    folder = os.path.join(data_root(), tables)
    raw = pd.read_parquet(f"{folder}/sensor_readings.parquet").drop_duplicates("seq").sort_values("seq")
    rows = [(k, int(t), None if pd.isna(v) else float(v))
            for k, t, v in zip(raw.sensor_id, raw.times, raw.temperature)]
    assert _session_rows(sensors.sensor_sessions(spark, folder)) == _model_rows(models.sessions(rows, 5000, 1000))


def test_small_buckets_do_not_change_sessions(spark, sf0001):
    df = sensors.readings(spark, sf0001)
    a = _session_rows(event_time_sessions(df, "sensor_id", "seq", "times", 5000, 1000, value="temperature"))
    b = _session_rows(event_time_sessions(df, "sensor_id", "seq", "times", 5000, 1000, value="temperature",
                                          bucket_rows=97))
    assert a == b


def test_session_trail_strings(spark):
    df = spark.createDataFrame([(0, "sensor_1", 1000, 1.0), (1, "sensor_1", 2000, 2.0),
                                (2, "sensor_1", 7000, 1.0), (3, "sensor_1", 12001, 4.0),
                                (4, "sensor_2", 50, 1.0), (5, "sensor_2", 60, 1.0)],
                               "seq long, sensor_id string, times long, temperature double")
    s = event_time_sessions(df, "sensor_id", "seq", "times", 5000, 1000, value="temperature", members=True)
    trails = dict(((r.sensor_id, _ms(r.session_start)), list(r.member_times)) for r in s.collect())
    # sensor_2's readings arrive after the watermark passed 11001 ms, so both are late
    assert trails == {("sensor_1", 1000): [1000, 2000, 7000], ("sensor_1", 12001): [12001]}


def test_session_trail_job_format(spark, tmp_path):
    rows = [(0, "sensor_1", 1000, 1.0, pd.Timestamp("2026-03-01", tz="UTC")),
            (1, "sensor_1", 2000, 2.0, pd.Timestamp("2026-03-01", tz="UTC")),
            (2, "sensor_1", 7000, 1.0, pd.Timestamp("2026-03-01", tz="UTC")),
            (3, "sensor_1", 12001, 4.0, pd.Timestamp("2026-03-01", tz="UTC"))]
    pdf = pd.DataFrame(rows, columns=["seq", "sensor_id", "times", "temperature", "arrival_ts"])
    pdf["arrival_ts"] = pdf["arrival_ts"].astype("datetime64[us, UTC]")
    pdf.to_parquet(tmp_path / "sensor_readings.parquet")
    got = {r.trail for r in sensors.session_trail_string(spark, str(tmp_path)).collect()}
    assert got == {"sensor_11000--20000--7000", "sensor_1"}


def test_timed_line_sessions_match_model(spark, sf001):
    g = timed.good_lines(spark, sf001).orderBy("seq").collect()
    rows = [(r.key, r.ms, None) for r in g]
    got = sorted((r.key, _ms(r.session_start), _ms(r.session_end), r.n)
                 for r in timed.timed_line_sessions(spark, sf001).collect())
    want = sorted((k, s, e, n) for k, s, e, n, _ in models.sessions(rows, 5000, 1000))
    assert got == want


@pytest.mark.parametrize("times,expected", [
    ([0, 1000, 4999], [[0, 1000, 4999]]),
    ([0, 1000, 5000], []),
    ([0, 3000, 6000, 7000], [[3000, 6000, 7000]]),
])
def test_expiry_small_cases(spark, times, expected):
    df = spark.createDataFrame([("k", i, t, t) for i, t in enumerate(times)], "key string, seq long, t long, v long")
    got = [list(r["values"]) for r in expiring_alerts(df, "key", "seq", "t", "v", 3, 5000).collect()]
    assert got == expected


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_ttl_alerts_match_model(spark, tables):
    folder = os.path.join(data_root(), tables)
    raw = pd.read_parquet(f"{folder}/gauge_readings.parquet").drop_duplicates("seq").sort_values("seq")
    rows = [(k, int(q), int(pd.Timestamp(t).value // 1000), None if pd.isna(v) else int(v))
            for k, q, t, v in zip(raw.key, raw.seq, raw.ts, raw.value)]
    want = sorted((k, q, vals, a, b) for k, q, vals, a, b in models.expiring_alerts(rows, 400, 3, 5_000_000))
    got = sorted((r.key, r.fired_seq, list(r["values"]), int(pd.Timestamp(r.first_ts).value // 1000),
                  int(pd.Timestamp(r.last_ts).value // 1000))
                 for r in gauges.threshold_alerts_keyed_ttl(spark, folder).collect())
    assert got == want


def test_hot_key_is_cut_into_epochs(spark):
    import random

    from tidepool.operators import eventtime as et
    from tidepool.operators.sequential import with_epochs
    from pyspark.sql import functions as F

    rng = random.Random(5)
    rows = []
    # made-up readings on one clock: the hot key reports every second for 20 s, then pauses 10 s,
    # while five cold keys report in turn every second throughout; a few hot readings arrive 3 s late
    for second in range(1, 1801):
        clock = second * 1000
        rows.append((f"cold{second % 5}", clock, 2.0))
        if second % 30 < 20:
            rows.append(("hot", clock - (3000 if rng.random() < 0.05 else 0), 1.0))
    df = spark.createDataFrame([(i, k, t, v) for i, (k, t, v) in enumerate(rows)],
                               "seq long, sensor_id string, times long, temperature double")
    assert sum(1 for r in rows if r[0] == "hot") * 3 >= len(rows)
    got = _session_rows(event_time_sessions(df, "sensor_id", "seq", "times", 5000, 1000, value="temperature",
                                            bucket_rows=128))
    assert got == _model_rows(models.sessions(rows, 5000, 1000))
    wm = et.with_watermark(df.select(F.col("sensor_id").alias("key"), "seq", F.col("times").alias("t")),
                           "seq", "t", 1000, name="wm")
    ep = with_epochs(wm, "key", "seq", "t", lambda prev: prev + F.lit(4999) <= F.col("wm"), bucket_rows=128)
    sizes = [r["count"] for r in ep.where("key = 'hot'").groupBy("epoch").count().collect()]
    assert len(sizes) >= 50 and max(sizes) <= 40


def test_never_pausing_key_is_aggregated_not_replayed(spark):
    import random

    from pyspark.sql import functions as F

    rng = random.Random(9)
    rows = []
    # made-up readings: the hot key reports every 700 ms without pause, some readings arrive
    # 2 to 90 s late; two other keys report in bursts
    for i in range(1, 3001):
        clock = i * 700
        late = rng.random() < 0.03
        rows.append(("hot", clock - (rng.randrange(2000, 90000) if late and clock > 90000 else 0), 1.0))
        if i % 3 == 0:
            rows.append((f"cold{(i // 40) % 2}", clock if (i // 40) % 3 else clock - 20000, 2.0))
    df = spark.createDataFrame([(i, k, t, v) for i, (k, t, v) in enumerate(rows)],
                               "seq long, sensor_id string, times long, temperature double")
    out = event_time_sessions(df, "sensor_id", "seq", "times", 5000, 1000, value="temperature", bucket_rows=256)
    assert _session_rows(out) == _model_rows(models.sessions(rows, 5000, 1000))
    hot = out.where(F.col("sensor_id") == "hot").collect()
    assert len(hot) == 1 and hot[0].n == 3000
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "MapInPandas" in plan


@pytest.mark.parametrize("bucket_rows", [64, 1 << 20])
def test_expiring_alerts_with_a_hot_key(spark, bucket_rows):
    import random

    rng = random.Random(21)
    rows, t = [], 0
    # made-up meter readings: one key hits every 1.5 s without pause (nothing expires), others hit
    # with gaps of up to 8 s (entries expire); a few readings arrive out of order
    for i in range(2400):
        t += 1500
        rows.append(("hot", i * 2, t - (4000 if rng.random() < 0.02 else 0), 500))
        rows.append((f"cold{i % 4}", i * 2 + 1, t + rng.randrange(0, 8000) * (i % 2), 400 + (i % 3)))
    df = spark.createDataFrame(rows, "key string, seq long, t long, v long")
    got = sorted((r.key, r.fired_seq, tuple(r["values"]), r.first_t, r.last_t)
                 for r in expiring_alerts(df, "key", "seq", "t", "v", 3, 5000, bucket_rows=bucket_rows).collect())
    want = sorted((k, q, tuple(vals), a, b) for k, q, vals, a, b in models.expiring_alerts(rows, 400, 3, 5000))
    assert got == want


def test_small_buckets_do_not_change_expiring_alerts(spark, sf001):
    from pyspark.sql import functions as F

    hits = (gauges.readings(spark, sf001).where(F.col("value") >= 400).dropDuplicates(["seq"])
            .withColumn("us", F.unix_micros("ts")))
    def rows(df):
        return sorted((r.key, r.fired_seq, tuple(r["values"]), r.first_t, r.last_t) for r in df.collect())

    a = rows(expiring_alerts(hits, "key", "seq", "us", "value", 3, 5_000_000))
    b = rows(expiring_alerts(hits, "key", "seq", "us", "value", 3, 5_000_000, bucket_rows=8))
    assert a == b and len(a) > 0


def _sensor_rows(folder):
    raw = pd.read_parquet(f"{folder}/sensor_readings.parquet").drop_duplicates("seq").sort_values("seq")
    return [(k, int(t), None if pd.isna(v) else float(v)) for k, t, v in zip(raw.sensor_id, raw.times, raw.temperature)]


def test_session_trails_match_model(spark, sf001):
    def trail(k, times):
        if len(times) == 1:
            return k
        return f"{k}{times[0]}--{times[1]}" + "".join(f"0--{t}" for t in times[2:])

    want = sorted((k, s, trail(k, ts)) for k, s, ts, _ in models.session_members(_sensor_rows(sf001), 5000, 1000))
    got = sorted((r.sensor_id, _ms(r.session_start), r.trail) for r in sensors.session_trail_string(spark, sf001).collect())
    assert got == want


def test_session_summary_matches_model(spark, sf001):
    rows = _sensor_rows(sf001)
    per: dict = {}
    for k, start, times, idx in models.session_members(rows, 5000, 1000):
        per.setdefault(k, []).append((max(times) - min(times), len(times), [rows[i][2] for i in idx]))
    got = {r.sensor_id: r for r in sensors.sensor_session_summary(spark, sf001).collect()}
    assert set(got) == set(per)
    for k, sess in per.items():
        r = got[k]
        values = [v for _, _, vs in sess for v in vs if v is not None]
        assert (r.sessions, r.readings, r.longest_ms) == (len(sess), sum(n for _, n, _ in sess),
                                                          max(span for span, _, _ in sess))
        assert (r.mean_temperature is None) == (not values)
        if values:
            assert abs(r.mean_temperature - sum(values) / len(values)) < 1e-9


def test_member_lists_match_model_when_epochs_are_aggregated(spark, sf0001):
    rows = _sensor_rows(sf0001)
    df = sensors.readings(spark, sf0001)
    out = event_time_sessions(df, "sensor_id", "seq", "times", 5000, 1000, value="temperature", members=True,
                              distinct=True, bucket_rows=64)
    got = sorted((r.sensor_id, _ms(r.session_start), tuple(r.member_times)) for r in out.collect())
    want = sorted((k, s, tuple(ts)) for k, s, ts, _ in models.session_members(rows, 5000, 1000))
    assert got == want

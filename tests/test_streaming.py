"""Streaming forms equal their batch forms on in-order replays."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tidepool.functions.tokenize import streaming_tokens
from tidepool.operators.wordcount import windowed_counts
from tidepool.plans import text
from tidepool.streaming.keyed import ExpiringAlertStream, GroupStream, RunningSumStream
from tidepool.streaming.runner import file_stream, run_available


def test_windowed_word_count_stream_emits_each_window_once(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.001")
    lines = spark.read.parquet(os.path.join(folder, "text_lines.parquet"))
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    hi = lines.agg(F.max("line_id")).first()[0]
    # made-up closing line far after the input: no tokens, it only moves the watermark on
    closing = lines.limit(1).select(
        F.lit(hi + 1).cast("long").alias("line_id"), "file", "line_no", F.lit("").alias("value"),
        F.timestamp_millis(F.lit(4102444800000)).alias("arrival_ts"))

    def start():
        counts = windowed_counts(file_stream(spark, src, lines.schema), streaming_tokens("value"), "arrival_ts",
                                 "3 seconds", watermark="0 seconds")
        return (counts.writeStream.format("parquet").outputMode("append").option("path", out)
                .option("checkpointLocation", ckpt).trigger(availableNow=True).start())

    lines.where(F.col("line_id") <= hi // 2).write.parquet(src)
    run_available(start)
    lines.where(F.col("line_id") > hi // 2).unionByName(closing).write.mode("append").parquet(src)
    run_available(start)
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    want = sorted(tuple(r) for r in text.windowed_word_count(spark, folder).collect())
    assert got == want


def _in_two_runs(spark, tmp_path, df, start):
    """Stream ``df`` up to seq 4, stop, add the rest and start again from the checkpoint."""
    src = str(tmp_path / "in")
    for part in ("seq <= 4", "seq > 4 or seq = 3"):
        df.where(part).write.mode("append").parquet(src)
        run_available(lambda: start(file_stream(spark, src, df.schema), str(tmp_path / "ckpt")))


BIG = 2**53 + 1
READINGS = [(0, "a", BIG), (1, "b", 2), (1, "b", 2), (2, "a", None), (3, "a", 1), (4, None, 5), (5, "a", 4), (6, "b", 7),
            (7, None, 8), (8, "a", None), (9, "a", 3), (9, "a", 3)]


@pytest.mark.parametrize("bucket_rows", [None, 2])
def test_running_sums_stream_over_a_restart(spark, tmp_path, bucket_rows):
    df = spark.createDataFrame(READINGS, "seq long, key string, value long")
    sums = RunningSumStream("key", "seq", "value", str(tmp_path / "state"), str(tmp_path / "out"), bucket_rows)
    _in_two_runs(spark, tmp_path, df, sums.start)
    assert sorted((r.seq, r.key, r.total) for r in sums.results(spark).collect()) == [
        (0, "a", BIG), (1, "b", 2), (2, "a", BIG), (3, "a", BIG + 1), (4, None, 5), (5, "a", BIG + 5), (6, "b", 9),
        (7, None, 13), (8, "a", BIG + 5), (9, "a", BIG + 8)]


@pytest.mark.parametrize("bucket_rows", [None, 2])
def test_groups_stream_over_a_restart(spark, tmp_path, bucket_rows):
    df = spark.createDataFrame(READINGS, "seq long, key string, value long")
    groups = GroupStream("key", "seq", "value", 2, str(tmp_path / "state"), str(tmp_path / "out"), bucket_rows)
    _in_two_runs(spark, tmp_path, df, groups.start)
    assert {tuple(r) for r in groups.windows(spark).collect()} == {
        ("a", 1, 0, 2, BIG, BIG), ("a", 2, 3, 5, 5, 4), ("a", 3, 8, 9, 3, 3), ("b", 1, 1, 6, 9, 7), (None, 1, 4, 7, 13, 8)}
    assert ("a", 2, [BIG, None]) in [tuple(r) for r in groups.alerts(spark).collect()]


def test_fan_out_writes_one_folder_per_tag(spark, tmp_path):
    from tidepool.operators.routing import fan_out, tag

    df = spark.createDataFrame([(1,), (2,), (-4,)], "value int")
    tagged = tag(df, [("even", F.col("value") % 2 == 0), ("negative", F.col("value") < 0)], default="other")
    fan_out(tagged, str(tmp_path / "tags"))
    back = spark.read.parquet(str(tmp_path / "tags"))
    got = sorted((r.tag, r.value) for r in back.collect())
    assert got == [("even", -4), ("even", 2), ("negative", -4), ("other", 1)]


def test_arrival_sessions_stream_equal_batch(spark, tmp_path):
    from tidepool.plans import sensors
    from tidepool.streaming.windows import session_sums

    folder = os.path.join(data_root(), "sf0.001")
    readings = spark.read.parquet(os.path.join(folder, "sensor_readings.parquet")).dropDuplicates(["seq"])
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    hi = readings.agg(F.max("seq")).first()[0]
    # made-up closing reading of its own sensor, far later: it only moves the watermark on
    closing = readings.limit(1).select(F.lit(hi + 1).cast("long").alias("seq"), F.lit("closing").alias("sensor_id"),
                                       "times", "temperature",
                                       F.timestamp_millis(F.lit(4102444800000)).alias("arrival_ts"))

    def start():
        s = session_sums(file_stream(spark, src, readings.schema), "sensor_id", "arrival_ts", "5 seconds",
                         [F.count(F.lit(1)).alias("n"), F.sum("temperature").alias("total")])
        return (s.writeStream.format("parquet").outputMode("append").option("path", out)
                .option("checkpointLocation", ckpt).trigger(availableNow=True).start())

    readings.where(F.col("seq") <= hi // 2).write.parquet(src)
    run_available(start)
    readings.where(F.col("seq") > hi // 2).unionByName(closing).write.mode("append").parquet(src)
    run_available(start)
    norm = lambda rows: sorted((r.sensor_id, r.session_start, r.session_end, r.n,
                                None if r.total is None else round(r.total, 6)) for r in rows)
    got = norm(spark.read.parquet(out).where("sensor_id <> 'closing'").collect())
    assert got == norm(sensors.processing_time_sessions(spark, folder).collect())


@pytest.mark.parametrize("bucket_rows", [None, 200])
def test_expiring_alerts_stream_equal_batch(spark, tmp_path, bucket_rows):
    from tidepool.plans import gauges

    folder = os.path.join(data_root(), "sf0.01")
    raw = spark.read.parquet(os.path.join(folder, "gauge_readings.parquet")).withColumn("ms", F.unix_millis("ts"))
    src, work = str(tmp_path / "in"), str(tmp_path)
    hi = raw.agg(F.max("seq")).first()[0]

    def alerts():
        return ExpiringAlertStream("key", "seq", "value", 3, 5000, f"{work}/state", f"{work}/out", "ms", bucket_rows)

    for lo, up in [(0, hi // 3), (hi // 3 + 1, 2 * hi // 3), (2 * hi // 3 + 1, hi)]:
        raw.where(F.col("seq").between(lo, up)).write.mode("append").parquet(src)
        run_available(lambda: alerts().start(file_stream(spark, src, raw.schema).where("value >= 400"), f"{work}/ckpt"))
    got = sorted((r.key, r.fired_seq, tuple(r["values"])) for r in alerts().results(spark).collect())
    want = sorted((r.key, r.fired_seq, tuple(r["values"]))
                  for r in gauges.threshold_alerts_keyed_ttl(spark, folder).collect())
    assert got == want


def test_expiry_across_a_restart(spark, tmp_path):
    """Hit times made up for the test: the first expires before the alert, the last two wait in vain."""
    hits = spark.createDataFrame([("k", i, t, 500) for i, t in enumerate([0, 3000, 6000, 7000, 20000, 20001])],
                                 "key string, seq long, t long, value long")
    src, work = str(tmp_path / "in"), str(tmp_path)
    for part in ("seq < 3", "seq >= 3"):
        hits.where(part).write.mode("append").parquet(src)
        alerts = ExpiringAlertStream("key", "seq", "value", 3, 5000, f"{work}/state", f"{work}/out", "t")
        run_available(lambda: alerts.start(file_stream(spark, src, hits.schema), f"{work}/ckpt"))
    assert [(r.fired_seq, list(r["values"]), r.first_ms) for r in alerts.results(spark).collect()] == [(3, [500] * 3, 3000)]


def test_hits_expire_on_the_wall_clock(spark, tmp_path):
    """Hits made up for the test: two in one micro-batch, the third in the next, before or after the others expire."""
    import time

    schema = "key string, seq long, value long"
    for name, ttl, pause, alerts in (("kept", 3_600_000, 0, 1), ("gone", 50, 0.1, 0)):
        stream = ExpiringAlertStream("key", "seq", "value", 3, ttl, f"{tmp_path}/{name}/state", f"{tmp_path}/{name}/out")
        stream.process(spark.createDataFrame([("k", 1, 400), ("k", 2, 401)], schema), 0)
        time.sleep(pause)
        stream.process(spark.createDataFrame([("k", 2, 401), ("k", 3, 402)], schema), 1)
        found = stream.results(spark).collect()
        assert [list(r["values"]) for r in found] == [[400, 401, 402]] * alerts


def test_cli_lists_the_jobs():
    import subprocess
    import sys

    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": root}
    listed = subprocess.run([sys.executable, "-m", "tidepool", "list"], capture_output=True, text=True, env=env,
                            timeout=120, check=True).stdout
    assert "sensors.tumbling_window_sum" in listed and "employees.insert_employees " not in listed


def test_event_time_stamping_passes_every_row(spark, tmp_path):
    from tidepool.streaming.windows import stamp_event_time

    folder = os.path.join(data_root(), "sf0.001")
    readings = spark.read.parquet(os.path.join(folder, "sensor_readings.parquet"))
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    readings.write.parquet(src)

    def start():
        s = stamp_event_time(file_stream(spark, src, readings.schema), "times", "5 seconds")
        return (s.select("seq", "sensor_id", "event_time", "temperature").writeStream.format("parquet")
                .option("path", out).option("checkpointLocation", ckpt).trigger(availableNow=True).start())

    run_available(start)
    assert spark.read.parquet(out).count() == readings.count()


def test_kafka_decode_and_window_counts_match_python(spark):
    import re
    from collections import Counter

    import pandas as pd

    folder = os.path.join(data_root(), "sf0.01")
    raw = pd.read_parquet(os.path.join(folder, "kafka_records.parquet"))
    lines = [(t, p, o, v.decode("utf-8", "replace")) for t, p, o, v in
             zip(raw.topic, raw.partition, raw.offset, raw.value) if v is not None]
    got = Counter((r.topic, r.partition, r.offset, r.line) for r in text.kafka_topic_print(spark, folder).collect())
    assert got == Counter(lines)

    once = raw.drop_duplicates(["topic", "partition", "offset"])
    want = Counter()
    for ts, v in zip(once.timestamp, once.value):
        if v is None:
            continue
        start = (int(pd.Timestamp(ts).value // 1000) // 3_000_000) * 3_000_000
        for w in re.split("[\\n ,]", v.decode("utf-8", "replace").lower()):
            if w:
                want[(start, w)] += 1
    got = Counter()
    for r in text.kafka_windowed_word_count(spark, folder).collect():
        got[(int(pd.Timestamp(r.window_start).value // 1000), r.word)] += r["count"]
    assert got == want


def test_counter_stream_is_paced_and_contiguous(spark, tmp_path):
    import time

    from tidepool.sources.generated import counter_stream

    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    q = (counter_stream(spark, 1000, rows_per_second=5).writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", ckpt).trigger(processingTime="1 second").start())
    try:
        time.sleep(12)
    finally:
        q.stop()
    values = sorted(r.value for r in spark.read.parquet(out).collect())
    assert values == list(range(len(values))) and 0 < len(values) < 5 * 14


def test_message_dedup_with_bounded_state(spark, tmp_path):
    from tidepool.sources import kafka

    folder = os.path.join(data_root(), "sf0.001")
    records = spark.read.parquet(os.path.join(folder, "kafka_records.parquet"))
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    records.write.parquet(src)

    def start():
        lines = kafka.decode_lines(kafka.distinct_messages(file_stream(spark, src, records.schema), within="30 days"))
        return (lines.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt)
                .trigger(availableNow=True).start())

    run_available(start)
    want = kafka.decode_lines(kafka.distinct_messages(records)).count()
    assert spark.read.parquet(out).count() == want

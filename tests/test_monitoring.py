"""The sensor monitor and the message index across stops, repeated batches and large keys."""

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from tidepool.plans import sensors
from tidepool.session import new_work_dir
from tidepool.streaming.indexing import MessageIndexStream
from tidepool.streaming.monitoring import SensorMonitor
from tidepool.streaming.sessions import EventTimeSessionStream


def batches(df, order, n=3):
    """The rows in ``n`` consecutive ranges of ``order``."""
    lo, hi = df.agg(F.min(order), F.max(order)).first()
    part = F.floor((F.col(order) - lo) / ((hi - lo) // n + 1))
    return [df.where(part == i) for i in range(n)]


@pytest.mark.parametrize("bucket_rows", [None, 300])
def test_monitor_survives_a_stop_between_its_tables(spark, sf0001, bucket_rows):
    readings = sensors.readings(spark, sf0001)
    folder = new_work_dir(spark, "test-monitor")
    first, second, third = batches(readings, "seq")
    monitor = SensorMonitor(folder, bucket_rows=bucket_rows)
    monitor.process(first, 0)
    monitor.session_step.process(second, 1)  # stopped before the alerts were written

    restarted = SensorMonitor(folder, bucket_rows=bucket_rows)
    restarted.process(second, 1)
    restarted.process(third, 2)
    restarted.process(third, 2)
    restarted.close_sessions(spark)
    expected = sensors.sensor_sessions(spark, sf0001)
    assert rows_of_spark(restarted.sessions(spark).select(expected.columns)) == rows_of_spark(expected)
    alerts = sensors.sensor_temperature_alerts(spark, sf0001).select("sensor_id", "fired_seq", F.col("temperatures").alias("values"))
    assert not alerts.isEmpty() and rows_of_spark(restarted.alerts(spark)) == rows_of_spark(alerts)
    totals = restarted.control_totals(readings).collect()
    assert len(totals) == readings.select("sensor_id").distinct().count()
    assert sum(r.late for r in totals) > 0 and all(r.readings == r.in_sessions + r.late for r in totals)


@pytest.mark.parametrize("bucket_rows", [None, 100])
def test_sessions_compute_a_micro_batch_few_times(spark, bucket_rows):
    """Work after the watermarks must not compute them, and with them the whole batch, again."""
    seen = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            seen.add(part.num_rows)
            yield part

    rows = spark.range(1000).selectExpr("cast(id % 7 as string) key", "id seq", "id * 900 t").mapInArrow(counted, "key string, seq long, t long")
    folder = new_work_dir(spark, "test-session-reads")
    sessions = EventTimeSessionStream("key", "seq", "t", 5000, 1000, None, f"{folder}/state", f"{folder}/out", bucket_rows)
    sessions.process(rows, 0)
    sessions.flush(spark)
    assert sessions.results(spark).agg(F.sum("n")).first()[0] == 1000
    assert seen.value <= 3 * 1000


def test_sessions_of_odd_micro_batches(spark):
    """An empty batch, copies within and between batches, a null key, and null and NaN values."""
    folder = new_work_dir(spark, "test-session-odd")
    sessions = EventTimeSessionStream("key", "seq", "t", 5000, 1000, "v", f"{folder}/state", f"{folder}/out")
    one = [("a", 0, 0, 1.0), ("a", 0, 0, 1.0), (None, 1, 500, None), ("", 2, 600, float("nan"))]
    two = [one[-1], ("a", 3, 1000, 2.0), (None, 4, 900, 3.0)]
    for number, rows in enumerate([[], one, [], two]):
        sessions.process(spark.createDataFrame(rows, "key string, seq long, t long, v double"), number)
    sessions.flush(spark)
    assert {(r.key, r.n, r.total) for r in sessions.results(spark).collect()} == {("a", 2, 3.0), (None, 2, 3.0), ("", 1, None)}


def test_message_index_is_unharmed_by_redelivery(spark):
    """Messages made up for the test: copies, a tombstone, an empty text, line breaks and malformed UTF-8."""
    values = [b"one", b"", b"a\n\nb \"c\"", b"x\xff\xfey", None, b"one"] + [b"%d" % i for i in range(250)]
    rows = [("T", i % 2, i, bytearray(v) if v is not None else None) for i, v in enumerate(values)]
    records = spark.createDataFrame(rows + rows[:3], "topic string, partition int, offset long, value binary")
    folder = new_work_dir(spark, "test-index")
    for turn in range(2):
        for number, batch in enumerate(batches(records, "offset")):
            MessageIndexStream("Messages", folder).process(batch.coalesce(1 + turn), number)
        found = MessageIndexStream("Messages", folder).documents(spark).collect()
        assert sorted(map(tuple, found)) == sorted(
            (f"T-{i % 2}-{i}", "messages", v.decode("utf-8", "replace")) for i, v in enumerate(values) if v is not None)

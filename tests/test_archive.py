"""The topic archive across redelivery, repeated batches, restarts and odd messages."""

import datetime as dt

import pytest

from tests.compare import rows_of_spark
from tidepool.session import new_work_dir
from tidepool.streaming.archive import TopicArchive
from tidepool.streaming.runner import file_stream, run_available

SCHEMA = "topic string, partition int, offset long, timestamp timestamp, timestampType int, key binary, value binary"


def made_up_messages():
    """Messages made up for the test: gaps, tombstones, an empty and a malformed value, two days that take turns."""
    night = dt.datetime(2026, 3, 1, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)
    rows = []
    for topic, partition, offsets in (("007", 0, range(5, 40, 3)), ("a b", 1, [0, 1, 2, 9]), ("a b", 2, [7])):
        for i, offset in enumerate(offsets):
            value = (None, b"", b"\xff\xfe", "zwölf".encode())[i % 4]
            rows.append((topic, partition, offset, night + dt.timedelta(microseconds=i % 2), 0, b"k" if i % 3 else None, value))
    return rows


def expected_manifest(rows):
    """One message at a time, in offset order."""
    out, last = {}, {}
    for topic, partition, offset, time, _, _, value in sorted(set(rows), key=lambda r: r[:3]):
        day = out.setdefault((topic, partition, time.date()), [0, 0, 0, offset, offset, 0])
        day[0] += 1
        day[1] += value is None
        day[2] += len(value or b"")
        day[4] = offset
        day[5] += offset - last.get((topic, partition), offset - 1) - 1
        last[topic, partition] = offset
    return sorted((*k, *v) for k, v in out.items())


@pytest.mark.parametrize("bucket_rows", [None, 4])
def test_archive_holds_each_message_once(spark, bucket_rows):
    rows = made_up_messages()
    frames = [spark.createDataFrame(part, SCHEMA) for part in (rows[::2] + rows[:4:2], rows[1::2] + rows[::4], rows[:3])]
    folder = new_work_dir(spark, "test-archive")
    for number in (0, 1, 1, 2):
        TopicArchive(folder, bucket_rows).process(frames[number], number)
    archive = TopicArchive(folder, bucket_rows)
    kept = archive.messages(spark).select("topic", "partition", "offset", "timestamp", "key", "value")
    assert rows_of_spark(kept) == rows_of_spark(spark.createDataFrame(rows, SCHEMA).select(kept.columns))
    for _ in range(2):
        manifest = archive.write_manifest(spark)
        assert sorted(map(tuple, manifest.collect())) == expected_manifest(rows)


def test_archive_stream_goes_on_after_a_stop(spark, tmp_path):
    rows = made_up_messages()
    folder, source = new_work_dir(spark, "test-archive-stream"), str(tmp_path / "in")
    for part in (rows[:7], rows[4:]):
        spark.createDataFrame(part, SCHEMA).write.mode("append").parquet(source)
        run_available(lambda: TopicArchive(folder).start(file_stream(spark, source, SCHEMA)))
    assert TopicArchive(folder).messages(spark).count() == len(rows)
    assert TopicArchive(folder).write_manifest(spark).agg({"messages": "sum"}).first()[0] == len(rows)


def test_empty_topic_gives_an_empty_manifest(spark):
    archive = TopicArchive(new_work_dir(spark, "test-archive-empty"))
    archive.process(spark.createDataFrame([], SCHEMA), 0)
    assert archive.write_manifest(spark).isEmpty()

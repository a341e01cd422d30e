"""Small hand-built inputs with known answers, including odd rows."""

import json
import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidepool.functions.parse import parse_key_value, parse_timed
from tidepool.functions.tokenize import batch_tokens, raw_tokens, streaming_tokens
from tidepool.operators import routing
from tidepool.operators.alerts import threshold_alerts
from tidepool.operators.running import running_min_by, running_sum
from tidepool.operators.wordcount import tuple_lines, word_counts
from tidepool.sinks.search import FolderBulkTransport, index_actions, one_field_document, send_bulk, sent_actions
from tidepool.sinks.text import read_lines, write_by_task
from tidepool.sources import generated

WC_LINES = ["adha", "dad dasdkgjslg", "dsjkad  dskjkoi", "你好 好的  收到", "好的  收到", "好的  收到"]


def test_word_count_lines(spark):
    df = spark.createDataFrame([(v,) for v in WC_LINES], "value string")
    got = {r.word: r["count"] for r in word_counts(df, batch_tokens("value")).collect()}
    assert got == {"好的": 3, "收到": 3, "adha": 1, "dad": 1, "dasdkgjslg": 1, "dsjkad": 1, "dskjkoi": 1, "你好": 1}


@pytest.mark.parametrize("line,batch,streaming,raw", [
    ("A,b c", ["a,b", "c"], ["a", "b", "c"], ["A,b", "c"]),
    ("a  b  ", ["a", "b"], ["a", "b"], ["a", "", "b"]),
    (" a", ["a"], ["a"], ["", "a"]),
    ("", [], [], [""]),
    (" ", [], [], []),
    ("ΟΔΟΣ\tx", ["οδος\tx"], ["οδος\tx"], ["ΟΔΟΣ\tx"]),
    ("x，y\ny", ["x，y\ny"], ["x，y", "y"], ["x，y\ny"]),
])
def test_tokenizer_dialects(spark, line, batch, streaming, raw):
    r = spark.createDataFrame([(line,)], "value string").select(
        batch_tokens("value").alias("b"), streaming_tokens("value").alias("s"), raw_tokens("value").alias("r")).first()
    assert (list(r.b), list(r.s), list(r.r)) == (batch, streaming, raw)


def test_null_line_gives_no_tokens(spark):
    r = spark.createDataFrame([(None,)], "value string").select(
        batch_tokens("value").alias("b"), raw_tokens("value").alias("r")).first()
    assert list(r.b) == [] and list(r.r) == []


def test_key_value_parsing(spark):
    lines = ["HBase 4 x", "hbase", "hbase x", "hbase 1.5", "Ab 04 x", " ab 1", "ab  1", "", "ab 99999999999",
             "ab +7", "ab -2147483648", "ab 2147483648", "ab\t5", "ab 0x10"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "seq long, value string")
    got = [(r.key, r.value, r.bad) for r in parse_key_value(df).orderBy("seq").collect()]
    assert got == [("hbase", 4, False), (None, None, True), (None, None, True), (None, None, True),
                   ("ab", 4, False), (None, None, True), (None, None, True), (None, None, True),
                   (None, None, True), ("ab", 7, False), ("ab", -2147483648, False), (None, None, True),
                   (None, None, True), (None, None, True)]


def test_timed_parsing(spark):
    lines = ["node-15 1772594612539", "Node-7 1000 extra", "node-1", "node-1 1.5", "node-1  5", "ts=1 2", "n -5",
             "n 1772594612"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "seq long, value string")
    got = [(r.key, r.ms, r.bad) for r in parse_timed(df).orderBy("seq").collect()]
    assert got == [("node-15", 1772594612539, False), ("Node-7", 1000, False), (None, None, True),
                   (None, None, True), (None, None, True), ("ts=1", 2, False), ("n", -5, False),
                   ("n", 1772594612, False)]


def test_running_min_by_and_sum(spark):
    df = spark.createDataFrame([(0, "hadoop", 2), (1, "hbase", 3), (2, "hadoop", 5), (3, "hbase", 6)],
                               "seq long, key string, value int")
    mins = [(r.key, r.min_value) for r in running_min_by(df, ["key"], "seq", "value").orderBy("seq").collect()]
    sums = [(r.key, r.running_sum) for r in running_sum(df, ["key"], "seq", "value").orderBy("seq").collect()]
    assert mins == [("hadoop", 2), ("hbase", 3), ("hadoop", 2), ("hbase", 3)]
    assert sums == [("hadoop", 2), ("hbase", 3), ("hadoop", 7), ("hbase", 9)]


def test_min_by_ties_keep_the_earliest(spark):
    df = spark.createDataFrame([(0, "k", 5), (1, "k", 2), (2, "k", 2), (3, "k", 7)], "seq long, key string, value int")
    got = [r.min_seq for r in running_min_by(df, ["key"], "seq", "value", bucket_rows=2).orderBy("seq").collect()]
    assert got == [0, 1, 1, 1]


def test_running_sum_over_many_buckets_with_null_keys(spark):
    rows = [(i, None if i % 7 == 0 else f"k{i % 3}", i % 5) for i in range(200)]
    df = spark.createDataFrame(rows, "seq long, key string, value int")
    got = {r.seq: r.running_sum for r in running_sum(df, ["key"], "seq", "value", bucket_rows=16).collect()}
    totals: dict = {}
    for q, k, v in rows:
        totals[k] = totals.get(k, 0) + v
        assert got[q] == totals[k]


THRESHOLD_ROWS = [(0, "a", 50), (1, "a", 80), (2, "a", 400), (3, "a", 100), (4, "a", 200), (5, "a", 200),
                  (6, "b", 100), (7, "b", 200), (8, "b", 200), (9, "b", 500), (10, "b", 600), (11, "b", 700)]


def test_threshold_alerts(spark):
    df = spark.createDataFrame(THRESHOLD_ROWS + [(12, "b", None)], "seq long, key string, value long")
    keyed = threshold_alerts(df, ["key"], "seq", "value", 400, 3)
    assert [(r.key, [h.value for h in r.hits]) for r in keyed.collect()] == [("b", [500, 600, 700])]
    low = threshold_alerts(df, ["key"], "seq", "value", 100, 3).collect()
    assert sorted((r.key, [h.value for h in r.hits]) for r in low) == [
        ("a", [400, 100, 200]), ("b", [100, 200, 200]), ("b", [500, 600, 700])]
    unkeyed = threshold_alerts(df, [], "seq", "value", 400, 3, carry=["key"]).collect()
    assert [[(h.key, h.value) for h in r.hits] for r in unkeyed] == [[("a", 400), ("b", 500), ("b", 600)]]


def test_threshold_alerts_rejects_empty_groups(spark):
    df = spark.createDataFrame(THRESHOLD_ROWS, "seq long, key string, value long")
    with pytest.raises(ValueError):
        threshold_alerts(df, ["key"], "seq", "value", 400, 0)


def test_split_select_and_shards(spark):
    df = spark.createDataFrame([(0, 1), (1, 2), (2, 3), (3, None), (4, -1)], "seq long, value int")
    tagged = routing.tag(df, [("hadoop", F.col("value") == 2)], default="other")
    assert sorted(r.seq for r in routing.select_tags(tagged, ["other"]).collect()) == [0, 2, 3, 4]
    dealt = routing.deal(df, "seq", 2, 1, name="shard")
    got = [(r.shard, r.value) for r in routing.shard_filter(dealt, "value", "shard").orderBy("seq").collect()]
    assert got == [(1, 1), (0, 2), (1, 3)]


def test_parallel_text_write_layout(spark, tmp_path):
    df = spark.createDataFrame([(0, 1), (1, 2), (2, 3), (3, None)], "seq long, value int")
    dealt = routing.deal(df, "seq", 2, 1, name="task")
    write_by_task(dealt, "task", "seq", F.col("value"), str(tmp_path / "out"), tasks=2)
    got = sorted((r.task + 1, r.line) for r in read_lines(spark, str(tmp_path / "out")).collect())
    assert got == [(1, "2"), (2, "1"), (2, "3")]


def test_custom_placement_is_physical(spark):
    df = spark.range(30).select(F.col("id").alias("seq"), (F.col("id") % 3).cast("int").alias("partition"))
    placed = routing.place(df, 3).select("partition", F.spark_partition_id().alias("pid")).collect()
    assert all(r.partition == r.pid for r in placed)


def test_bulk_requests(spark, tmp_path):
    # 250 made-up strings in one partition: requests of 100, 100 and 50 actions
    df = spark.createDataFrame([(f"line {i}",) for i in range(250)], "value string").coalesce(1)
    actions = index_actions(df, "Test_Index", one_field_document("value"), doc_type="doc")
    sizes = sorted(r.actions for r in send_bulk(actions, FolderBulkTransport(str(tmp_path / "bulk"))).collect())
    assert sizes == [50, 100, 100]
    (name,) = [f for f in os.listdir(tmp_path / "bulk") if f.endswith(".ndjson")]
    bodies = [body.splitlines() for body in (tmp_path / "bulk" / name).read_text().split("\n\n")]
    docs = [json.loads(line) for body in bodies for line in body[1::2]]
    metas = [json.loads(line) for body in bodies for line in body[0::2]]
    assert sorted(d["data"] for d in docs) == sorted(f"line {i}" for i in range(250))
    assert all(m == {"index": {"_index": "test_index", "_type": "doc"}} for m in metas)
    sent = sent_actions(spark, str(tmp_path / "bulk")).collect()
    assert sorted(r.source for r in sent) == sorted(r.source for r in actions.collect())
    assert Counter(r.request_actions for r in sent) == {100: 200, 50: 50}


def test_tuple_lines(spark):
    r = spark.createDataFrame([("ab", 4)], "key string, v int").select(
        tuple_lines("key", "v").alias("a"), tuple_lines("key", "v", label="min").alias("b")).first()
    assert (r.a, r.b) == ("(ab,4)", "min> (ab,4)")


def test_sequences(spark):
    assert [r.value for r in generated.sequence(spark, 0, 20).orderBy("value").collect()] == list(range(21))
    assert generated.sequence(spark, 5, 4).count() == 0
    top = (1 << 63) - 1
    assert sorted(r.value for r in generated.sequence(spark, top - 2, top).collect()) == [top - 2, top - 1, top]
    assert [r.value for r in generated.series(spark, 10).orderBy("value").collect()] == list(range(1, 11))
    assert sorted(r.value for r in generated.counter(spark, 100).collect()) == list(range(100))


def test_sensor_generator_is_partition_independent(spark):
    a = generated.sensor_readings(spark, 30, 1_000, seed=7).orderBy("seq").collect()
    b = generated.sensor_rows(spark.range(300).repartition(7), 1_000, seed=7).orderBy("seq").collect()
    assert a == b
    assert [r.sensor_id for r in a[:11]] == [f"sensor_{i}" for i in range(1, 11)] + ["sensor_1"]
    assert int(pd.Timestamp(a[1].ts).value // 1_000_000) - int(pd.Timestamp(a[0].ts).value // 1_000_000) == 100


def test_sensor_generator_distribution(spark):
    df = generated.sensor_readings(spark, 20_000, 0, sensors=10, seed=3)
    sd = df.groupBy("sensor_id").agg(F.stddev("temperature").alias("sd")).collect()
    assert all(0.95 <= r.sd <= 1.05 for r in sd)
    bases = generated.sensor_readings(spark, 1, 0, sensors=2000, seed=3).agg(F.stddev("temperature")).first()[0]
    assert 18 <= bases <= 22


def test_literal_rows(spark):
    got = [(r.source, r.pos, r.value) for r in generated.literal_rows(spark, [1, 6, 8], "fromElements").collect()]
    assert got == [("fromElements", 0, 1), ("fromElements", 1, 6), ("fromElements", 2, 8)]


def test_running_reduce(spark):
    from tidepool.operators.running import running_reduce

    df = spark.createDataFrame([(0, "a", 4), (0, "b", 2), (1, "a", 3), (2, "a", None), (3, "a", 9)], "seq long, key string, v long")
    for bucket_rows in (1, 2, None):
        out = running_reduce(df, ["key"], "seq", "v", "max", "top", bucket_rows=bucket_rows)
        assert sorted((r.key, r.seq, r.top) for r in out.collect()) == [("a", 0, 4), ("a", 1, 4), ("a", 2, 4), ("a", 3, 9), ("b", 0, 2)]


def test_numbers_end_with_their_last_digit(spark):
    from tidepool.functions.parse import parse_key_value, parse_timed

    lines = spark.createDataFrame([("ab 12",), ("ab 12\r",), ("ab 12\n",)], "value string")
    assert [r.bad for r in parse_key_value(lines).collect()] == [False, True, True]
    assert [r.bad for r in parse_timed(lines).collect()] == [False, True, True]


def test_sessions_do_not_depend_on_bucket_size(spark):
    from tidepool.operators.sequential import event_time_sessions

    nan = float("nan")
    rows = [(0, "a", 1000, 1.0), (1, "a", 2000, nan), (2, "b", 2500, None), (3, "a", 3000, 2.0), (4, "a", 60_000, nan), (5, "a", 61_000, None)]
    df = spark.createDataFrame(rows, "seq long, key string, t long, v double")
    for bucket_rows in (1, 2, None):
        out = event_time_sessions(df, "key", "seq", "t", 5000, 1000, value="v", bucket_rows=bucket_rows)
        assert sorted((r.key, r.n, r.n_values, r.total) for r in out.collect() if r.n != 2) == [("a", 3, 2, 3.0), ("b", 1, 0, None)]
        assert [(r.n_values, r.total) for r in out.collect() if r.n == 2] == [(0, None)]


def test_task_parity_flat_map(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, -1, -2, None, 7, 8]], "value int")
    got = routing.task_parity_flat_map(df, "value", tasks=2).collect()
    # which values come out depends on where the rows were dealt; each must match its task's parity
    assert all(r.value % 2 == r.task for r in got)
    assert {r.value for r in got} <= {1, 2, 3, -2, 7, 8}


def test_raw_tokens_udtf_equals_column_tokens(spark):
    from tidepool.functions.udtf import register

    register(spark)
    lines = ["a  b  ", " a", "", " ", "A,b c", "x\ty"]
    spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "id int, value string").createOrReplaceTempView("ls")
    rows = spark.sql("SELECT id, pos, token FROM ls, LATERAL raw_tokens(value)").collect()
    by_udtf = {i: [t for _, p, t in sorted((r.id, r.pos, r.token) for r in rows if r.id == i)] for i in range(6)}
    cols = spark.table("ls").select("id", raw_tokens("value").alias("t")).collect()
    assert by_udtf == {r.id: list(r.t) for r in cols}


def test_labelled_and_count_lines(spark):
    from tidepool.plans.text import count_lines
    from tidepool.sinks.text import labelled

    counts = spark.createDataFrame([("好的", 3), ("adha", 1)], "word string, count long")
    assert sorted(r.value for r in count_lines(counts).collect()) == ["adha,1", "好的,3"]
    r = counts.select(labelled(tuple_lines("word", "count"), "window::::").alias("a"),
                      labelled(tuple_lines("word", "count")).alias("b")).orderBy("b").collect()
    assert [(x.a, x.b) for x in r] == [("window::::> (adha,1)", "(adha,1)"), ("window::::> (好的,3)", "(好的,3)")]

"""Prefix scans equal a plain ordered window, also with a hot key and tiny buckets."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidepool.operators.scan import Prefix, positions, prefix_scan


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(11)
    rows = []
    for seq in range(3000):
        key = "hot" if seq % 3 == 0 else (None if seq % 97 == 0 else f"k{rng.randrange(40)}")
        rows.append((seq, key, rng.randrange(-50, 50) if seq % 13 else None))
    # a few redelivered copies
    rows += [rows[i] for i in range(0, 3000, 101)]
    return spark.createDataFrame(rows, "seq long, key string, v long")


def _naive(df, inclusive):
    w = Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    return df.select("seq", F.sum("v").over(w).alias("s"), F.max("v").over(w).alias("m"),
                     (F.count(F.lit(1)).over(w)).alias("c"))


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("bucket_rows", [7, 64, 1 << 20])
def test_scan_equals_window(spark, skewed, inclusive, bucket_rows):
    df = skewed.dropDuplicates(["seq"])
    got = prefix_scan(df, "seq", [Prefix("s", "sum", "v"), Prefix("m", "max", "v"), Prefix("c", "count")],
                      keys=["key"], inclusive=inclusive, bucket_rows=bucket_rows)
    want = {r.seq: (r.s, r.m, r.c) for r in _naive(df, inclusive).collect()}
    assert {r.seq: (r.s, r.m, r.c) for r in got.collect()} == want


def test_distinct_scan_drops_copies(spark, skewed):
    got = prefix_scan(skewed, "seq", [Prefix("c", "count"), Prefix("s", "sum", "v")], keys=["key"],
                      bucket_rows=50, distinct=True)
    want = {r.seq: (r.c, r.s) for r in _naive(skewed.dropDuplicates(["seq"]), True).collect()}
    rows = got.collect()
    assert len(rows) == 3000
    assert {r.seq: (r.c, r.s) for r in rows} == want


def test_global_positions(spark, skewed):
    got = positions(skewed.dropDuplicates(["seq"]), "seq", bucket_rows=33).collect()
    assert sorted(r.pos for r in got) == list(range(3000))
    assert all(r.pos == r.seq for r in got)


def test_hot_key_is_split_by_buckets(spark, skewed):
    out = prefix_scan(skewed.dropDuplicates(["seq"]), "seq", [Prefix("c", "count")], keys=["key"], bucket_rows=100)
    plan = out._jdf.queryExecution().executedPlan().toString()
    # every row-level window is partitioned by the key and the bucket, never by the key alone
    row_windows = [line for line in plan.splitlines() if "Window [" in line and "__scan_l" in line]
    assert row_windows and all("__scan_bucket" in line for line in row_windows)
    per_group = (skewed.dropDuplicates(["seq"]).withColumn("b", F.expr("seq div 100"))
                 .groupBy("key", "b").count().agg(F.max("count")).first()[0])
    assert per_group <= 100


@pytest.mark.parametrize("max_hot", [0, 3, 10_000])
def test_hot_key_detection_paths_agree(spark, skewed, monkeypatch, max_hot):
    from tidepool.operators import scan

    monkeypatch.setattr(scan, "MAX_HOT_KEYS", max_hot)
    df = skewed.dropDuplicates(["seq"])
    got = prefix_scan(df, "seq", [Prefix("s", "sum", "v")], keys=["key"], bucket_rows=50)
    want = {r.seq: r.s for r in _naive(df, True).collect()}
    assert {r.seq: r.s for r in got.collect()} == want


def test_only_large_keys_are_cut(spark, skewed):
    df = skewed.dropDuplicates(["seq"])
    out = prefix_scan(df, "seq", [Prefix("c", "count")], keys=["key"], bucket_rows=500)
    plan = out._jdf.queryExecution().executedPlan().toString()
    # the hot key (a third of 3000 rows) is cut; the others stay whole: a small broadcast marks it
    assert "BroadcastHashJoin" in plan
    assert {r.seq: r.c for r in out.collect()} == {r.seq: r.c for r in _naive(df, True).collect()}


@pytest.mark.parametrize("rows", [2000, 8000])
def test_rows_of_a_task_do_not_grow_with_the_input(spark, monkeypatch, rows):
    from tidepool.operators import scan

    monkeypatch.setattr(scan, "TASK_ROWS", 100, raising=False)
    df = spark.range(rows).withColumnRenamed("id", "seq")
    out = scan.prefix_scan(df, "seq", [scan.Prefix("n", "count")], bucket_rows=20)
    assert out.where("n != seq + 1").isEmpty()
    assert out.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] <= 400

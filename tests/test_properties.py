"""Property tests: random small streams, including copies, nulls and late rows, against the models."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import models
from tidepool.operators.expiry import expiring_alerts
from tidepool.operators.sequential import event_time_sessions

# made-up readings: a few keys, times that jump forward or arrive late, some null values
rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-9000, 12000), st.one_of(st.none(), st.floats(0, 50))),
    min_size=1, max_size=40)

SETTINGS = settings(max_examples=12, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))


def _stream(steps):
    out, clock = [], 100_000
    for key, jump, value in steps:
        clock += max(jump, 0)
        out.append((key, clock + min(jump, 0), value))
    return out


@SETTINGS
@given(rows_strategy, st.sampled_from([2, 1 << 20]))
def test_sessions_match_model(spark, steps, bucket_rows):
    rows = _stream(steps)
    data = [(i, k, t, v) for i, (k, t, v) in enumerate(rows)]
    data += data[:3]  # redelivered copies keep their seq
    df = spark.createDataFrame(data, "seq long, sensor_id string, times long, temperature double")
    out = event_time_sessions(df, "sensor_id", "seq", "times", 5000, 1000, value="temperature", distinct=True,
                              bucket_rows=bucket_rows)
    got = sorted((r.sensor_id, int(r.session_start_ms), int(r.session_end_ms), r.n,
                  None if r.total is None else round(r.total, 6)) for r in out.collect())
    want = sorted((k, s, e, n, None if tot is None else round(tot, 6))
                  for k, s, e, n, tot in models.sessions(rows, 5000, 1000))
    assert got == want


@SETTINGS
@given(rows_strategy, st.sampled_from([2, 1 << 20]))
def test_expiring_alerts_match_model(spark, steps, bucket_rows):
    rows = [(k, i, t, None if v is None else int(v) * 10) for i, (k, t, v) in enumerate(_stream(steps))]
    df = spark.createDataFrame(rows, "key string, seq long, t long, v long")
    hits = df.where("v >= 200")
    got = sorted((r.key, r.fired_seq, tuple(r["values"]), r.first_t, r.last_t)
                 for r in expiring_alerts(hits, "key", "seq", "t", "v", 3, 5000, bucket_rows=bucket_rows).collect())
    want = sorted((k, q, tuple(vals), a, b) for k, q, vals, a, b in models.expiring_alerts(rows, 200, 3, 5000))
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["x", "y", None]), st.one_of(st.none(), st.integers(-50, 50))),
                min_size=1, max_size=60),
       st.sampled_from([1, 3, 17, 1 << 20]), st.booleans())
def test_prefix_scan_matches_ordered_window(spark, pairs, bucket_rows, inclusive):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tidepool.operators.scan import Prefix, prefix_scan

    data = [(i * 3, k, v) for i, (k, v) in enumerate(pairs)]
    df = spark.createDataFrame(data + data[:2], "seq long, key string, v long")
    got = prefix_scan(df, "seq", [Prefix("s", "sum", "v"), Prefix("m", "max", "v"), Prefix("c", "count")],
                      keys=["key"], inclusive=inclusive, bucket_rows=bucket_rows, distinct=True)
    once = df.dropDuplicates(["seq"])
    w = Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    want = once.select("seq", F.sum("v").over(w).alias("s"), F.max("v").over(w).alias("m"),
                       F.count(F.lit(1)).over(w).alias("c"))
    assert sorted(tuple(r) for r in got.select("seq", "s", "m", "c").collect()) == sorted(
        tuple(r) for r in want.collect())


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.one_of(st.none(), st.integers(0, 800))),
                min_size=1, max_size=50),
       st.sampled_from([2, 1 << 20]), st.booleans())
def test_threshold_alerts_are_groups_of_hits(spark, pairs, bucket_rows, keyed):
    from tidepool.operators.alerts import threshold_alerts

    data = [(i, k, v) for i, (k, v) in enumerate(pairs)]
    df = spark.createDataFrame(data + data[-2:], "seq long, key string, value long")
    keys = ["key"] if keyed else []
    got = sorted((r.fired_seq, tuple(h.value for h in r.hits))
                 for r in threshold_alerts(df, keys, "seq", "value", 400, 3, bucket_rows=bucket_rows,
                                           distinct=True).collect())
    buffers: dict = {}
    want = []
    for q, k, v in data:
        if v is None or v < 400:
            continue
        buf = buffers.setdefault(k if keyed else None, [])
        buf.append((q, v))
        if len(buf) == 3:
            want.append((q, tuple(x[1] for x in buf)))
            buf.clear()
    assert got == sorted(want)


def _java_split_space(s: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=5, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(alphabet=list("aZ ,\n\tΣσ好，"), max_size=12), min_size=1, max_size=30))
def test_tokenizers_match_python(spark, lines):
    import re

    from tidepool.functions.tokenize import batch_tokens, raw_tokens, streaming_tokens

    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "id int, value string")
    rows = df.select("id", batch_tokens("value").alias("b"), streaming_tokens("value").alias("s"),
                     raw_tokens("value").alias("r")).orderBy("id").collect()
    for line, r in zip(lines, rows):
        low = line.lower()
        assert list(r.b) == [t for t in low.split(" ") if t]
        assert list(r.s) == [t for t in re.split("[\n ,]", low) if t]
        assert list(r.r) == _java_split_space(line)

"""Physical plans: native jobs stay in the JVM, filters and projections reach the scan."""

import pytest

from tidepool.plans import feeds, gauges, keyvalue, sensors, text, timed

NATIVE = {
    "batch_word_count": text.batch_word_count,
    "windowed_word_count": text.windowed_word_count,
    "tokenize_raw": text.tokenize_raw,
    "kafka_windowed_word_count": text.kafka_windowed_word_count,
    "running_min_by_key": keyvalue.running_min_by_key,
    "grouped_sum_by_key": keyvalue.grouped_sum_by_key,
    "event_time_window_max": timed.event_time_window_max,
    "tumbling_window_sum": sensors.tumbling_window_sum,
    "sliding_window": sensors.sliding_window,
    "late_row_drop": sensors.late_row_drop,
    "threshold_alerts_keyed": gauges.threshold_alerts_keyed,
    "threshold_alerts_checkpointed": gauges.threshold_alerts_checkpointed,
    "count_window": gauges.count_window,
    "shard_parity_flat_map": feeds.shard_parity_flat_map,
}

PYTHON_NODES = ("MapInPandas", "FlatMapGroupsInPandas", "ArrowEvalPython", "BatchEvalPython", "PythonUDTF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(NATIVE))
def test_native_jobs_have_no_python(spark, sf0001, name):
    plan = _plan(NATIVE[name](spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_threshold_filter_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(gauges.threshold_alerts_keyed(spark, sf0001))
    assert "PushedFilters: [IsNotNull(value), GreaterThanOrEqual(value,400)]" in plan
    assert "ReadSchema: struct<seq:bigint,key:string,value:bigint>" in plan


def test_window_job_reads_only_needed_columns(spark, sf0001):
    plan = _plan(sensors.tumbling_window_sum(spark, sf0001))
    assert "arrival_ts" not in plan


def test_single_partition_exchanges_carry_bucket_offsets_only(spark, sf0001):
    plan = _plan(sensors.tumbling_window_sum(spark, sf0001)).splitlines()
    for i, line in enumerate(plan):
        if "Exchange SinglePartition" in line:
            below = "\n".join(plan[i + 1:i + 4])
            assert "HashAggregate" in below and "__scan_bucket" in below

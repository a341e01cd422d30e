"""Each job with expected-result SQL gives the same rows as DuckDB running that SQL."""

import os

import pytest

from tests.compare import diff, duck, rows_of_spark, rows_of_sql
from tests.conftest import data_root
from tidepool.plans import employees, feeds, gauges, keyvalue, levels, sensors, text, timed

CASES = {
    "batch_word_count": (text.batch_word_count, text.BATCH_WORD_COUNT_SQL),
    "word_count_text_export": (text.word_count_text_export, text.WORD_COUNT_TEXT_EXPORT_SQL),
    "tokenize_batch": (text.tokenize_batch, text.TOKENIZE_BATCH_SQL),
    "tokenize_streaming": (text.tokenize_streaming, text.TOKENIZE_STREAMING_SQL),
    "tokenize_raw": (text.tokenize_raw, text.TOKENIZE_RAW_SQL),
    "windowed_word_count": (text.windowed_word_count, text.WINDOWED_WORD_COUNT_SQL),
    "raw_token_window_count": (text.raw_token_window_count, text.RAW_TOKEN_WINDOW_COUNT_SQL),
    "search_index_strings": (text.search_index_strings, text.SEARCH_INDEX_STRINGS_SQL),
    "parse_key_value_lines": (keyvalue.parse_key_value_lines, keyvalue.PARSE_KEY_VALUE_LINES_SQL),
    "running_min_by_key": (keyvalue.running_min_by_key, keyvalue.RUNNING_MIN_BY_KEY_SQL),
    "running_sum_by_key": (keyvalue.running_sum_by_key, keyvalue.RUNNING_SUM_BY_KEY_SQL),
    "grouped_sum_by_key": (keyvalue.grouped_sum_by_key, keyvalue.GROUPED_SUM_BY_KEY_SQL),
    "labelled_result_lines": (keyvalue.labelled_result_lines, keyvalue.LABELLED_RESULT_LINES_SQL),
    "parse_timed_lines": (timed.parse_timed_lines, timed.PARSE_TIMED_LINES_SQL),
    "event_time_window_max": (timed.event_time_window_max, timed.EVENT_TIME_WINDOW_MAX_SQL),
    "tumbling_window_sum": (sensors.tumbling_window_sum, sensors.TUMBLING_WINDOW_SUM_SQL),
    "tumbling_offset_window": (sensors.tumbling_offset_window, sensors.TUMBLING_OFFSET_WINDOW_SQL),
    "sliding_window": (sensors.sliding_window, sensors.SLIDING_WINDOW_SQL),
    "window_fold_events": (sensors.window_fold_events, sensors.WINDOW_FOLD_EVENTS_SQL),
    "late_row_drop": (sensors.late_row_drop, sensors.LATE_ROW_DROP_SQL),
    "sensor_watermark_passthrough": (sensors.sensor_watermark_passthrough, sensors.SENSOR_WATERMARK_PASSTHROUGH_SQL),
    "processing_time_sessions": (sensors.processing_time_sessions, sensors.PROCESSING_TIME_SESSIONS_SQL),
    "round_robin_redistribute": (sensors.round_robin_redistribute, sensors.ROUND_ROBIN_REDISTRIBUTE_SQL),
    "sensor_temperature_alerts": (sensors.sensor_temperature_alerts, sensors.SENSOR_TEMPERATURE_ALERTS_SQL),
    "threshold_alerts_keyed": (gauges.threshold_alerts_keyed, gauges.THRESHOLD_ALERTS_KEYED_SQL),
    "threshold_alerts_checkpointed": (gauges.threshold_alerts_checkpointed, gauges.THRESHOLD_ALERTS_CHECKPOINTED_SQL),
    "count_window": (gauges.count_window, gauges.COUNT_WINDOW_SQL),
    "gauge_window_max": (gauges.gauge_window_max, gauges.GAUGE_WINDOW_MAX_SQL),
    "alerts_to_search_index": (gauges.alerts_to_search_index, gauges.ALERTS_TO_SEARCH_INDEX_SQL),
    "map_double": (feeds.map_double, feeds.MAP_DOUBLE_SQL),
    "union_feeds": (feeds.union_feeds, feeds.UNION_FEEDS_SQL),
    "split_select_other": (feeds.split_select_other, feeds.SPLIT_SELECT_OTHER_SQL),
    "split_multi_tag": (feeds.split_multi_tag, feeds.SPLIT_MULTI_TAG_SQL),
    "select_tags": (feeds.select_tags, feeds.SELECT_TAGS_SQL),
    "shard_parity_flat_map": (feeds.shard_parity_flat_map, feeds.SHARD_PARITY_FLAT_MAP_SQL),
    "custom_partition": (feeds.custom_partition, feeds.CUSTOM_PARTITION_SQL),
    "parallel_text_write": (feeds.parallel_text_write, feeds.PARALLEL_TEXT_WRITE_SQL),
    "literal_rows": (feeds.literal_rows, feeds.LITERAL_ROWS_SQL),
    "long_sequence": (feeds.long_sequence, feeds.LONG_SEQUENCE_SQL),
    "generated_series": (feeds.generated_series, feeds.GENERATED_SERIES_SQL),
    "counter_source": (feeds.counter_source, feeds.COUNTER_SOURCE_SQL),
    "co_map_streams": (feeds.co_map_streams, feeds.CO_MAP_STREAMS_SQL),
    "co_flat_map_shared_state": (feeds.co_flat_map_shared_state, feeds.CO_FLAT_MAP_SHARED_STATE_SQL),
    "jdbc_insert_employees": (employees.jdbc_insert_employees, employees.JDBC_INSERT_EMPLOYEES_SQL),
    "key_value_quarantine": (keyvalue.key_value_quarantine, keyvalue.KEY_VALUE_QUARANTINE_SQL),
    "timed_line_quarantine": (timed.timed_line_quarantine, timed.TIMED_LINE_QUARANTINE_SQL),
    "late_rows_per_sensor": (sensors.late_rows_per_sensor, sensors.LATE_ROWS_PER_SENSOR_SQL),
    "sensor_spikes": (levels.sensor_spikes, levels.SENSOR_SPIKES_SQL),
    "late_window_corrections": (levels.late_window_corrections, levels.LATE_WINDOW_CORRECTIONS_SQL),
    "parallel_late_readings": (levels.parallel_late_readings, levels.PARALLEL_LATE_READINGS_SQL),
    "sensor_minute_series": (levels.sensor_minute_series, levels.SENSOR_MINUTE_SERIES_SQL),
    "alert_incidents": (gauges.alert_incidents, gauges.ALERT_INCIDENTS_SQL),
    "file_keywords": (text.file_keywords, text.FILE_KEYWORDS_SQL),
    "word_count_lines": (text.word_count_lines, text.WORD_COUNT_LINES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, name, tables):
    folder = os.path.join(data_root(), tables)
    job, sql = CASES[name]
    got = rows_of_spark(job(spark, folder))
    want = rows_of_sql(duck(folder), sql)
    assert got == want, diff(got, want)

"""Plan shape: built-in batch queries stay on the JVM and never gather row-level data in one task."""

from __future__ import annotations

import pytest

from tidemark.plans import cars, events, ingest, jobs, purchases, sensors, text



def _named(name, query):
    query.__name__ = name
    return query


PARSED = [_named(f, lambda spark, folder, f=f: ingest.parse_feed(spark, folder, f).good) for f in ingest.FORMATS]
JOBS = [_named(name, lambda spark, folder, job=job: job.result(spark, folder)) for name, job in jobs.JOBS.items()]
BUILT_IN = [
    *PARSED, *JOBS, events.event_type_window_avg,
    sensors.filter_equals, sensors.expand_unit_conversion, sensors.dedup_sensor_readings,
    sensors.readings_per_probe, sensors.readings_per_site, sensors.rolling_sum_last, sensors.rolling_min_first,
    sensors.rolling_stats_export, sensors.count_trigger_cumulative, sensors.count_window_tumbling,
    sensors.watermark_bounded_delay, sensors.drop_late_events, sensors.late_events_report,
    sensors.tumbling_event_min, sensors.tumbling_event_avg, sensors.tumbling_arrival_min,
    sensors.closed_windows_only, sensors.sliding_arrival_avg, sensors.timer_cumulative_avg,
    sensors.timer_cumulative_avg_end_of_input, cars.assign_event_time, cars.count_window_sliding_all,
    cars.tumbling_event_sum, cars.session_arrival_sum, purchases.session_purchase_count,
    purchases.filter_threshold_alert, purchases.purchase_line_quantity, text.tokenize_words,
    text.word_count_total, text.windowed_word_count,
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BUILT_IN, ids=[q.__name__ for q in BUILT_IN])
def test_no_python_and_no_row_gathering(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = "\n".join(lines[i + 1:i + 3])
            # Only per-block totals of the prefix scan, or the few edge rows of each block,
            # may meet in one task.
            assert "keys=[_blk" in below or "_rpos" in below, below


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(sensors.filter_equals(spark, sf001))
    assert "PushedFilters: [IsNotNull(sensor_id), EqualTo(sensor_id," in plan
    pruned = _plan(sensors.readings_per_probe(spark, sf001))
    assert "ReadSchema: struct<sensor_id:string>" in pruned

"""User functions on streams: folds, aggregates and sessions that go on across micro-batches and restarts."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import types as T

from tests.test_streaming import T0, _late_rows, _run_in_files
from tidemark.streaming.user_functions import SessionFunction, aggregate_results, aggregate_stream, fold_stream


def _show(value):
    return "nan" if isinstance(value, float) and math.isnan(value) else value if value is None else round(value, 9)


@pytest.mark.parametrize("files", [1, 3, 7])
def test_a_session_function_gets_each_closed_session_once(spark, tmp_path, files):
    rows, calls = _late_rows(), tmp_path / "calls"
    calls.mkdir()

    def note(key, window, seen):
        with open(calls / f"{key[0]}-{window[0]:%H%M%S%f}", "a") as file:
            file.write(f"{len(seen)} ")
        yield key[0], len(seen)

    counter = SessionFunction(["sensor_id"], "arrival_time", 2.0, note, ["seq"],
                              T.StructType([T.StructField("sensor_id", T.StringType()), T.StructField("n", T.LongType())]))
    job = _run_in_files(spark, tmp_path, rows, files, counter.start)
    sessions, last = [], {}
    for r in rows:
        before = last.get(r["sensor_id"])
        if before is None or (r["arrival_time"] - before[0]).total_seconds() > 2:
            sessions.append([r["sensor_id"], (r["arrival_time"] - T0).total_seconds(), 0])
            last[r["sensor_id"]] = before = (r["arrival_time"], sessions[-1])
        before[1][2] += 1
        last[r["sensor_id"]] = (r["arrival_time"], before[1])
    end = (rows[-1]["arrival_time"] - T0).total_seconds()
    closed = sum((last[s[0]][1] is not s) or (last[s[0]][0] - T0).total_seconds() + 2 < end for s in sessions)
    seen = [file.read_text().split() for file in calls.iterdir()]
    assert len(seen) == closed and all(len(s) == 1 for s in seen)
    assert sorted((r.sensor_id, r.n) for r in counter.results(spark, job).collect()) == sorted((s[0], s[2]) for s in sessions)


def longest_rise(readings):
    best = run = None
    for seq, value in readings:
        run = (*run[:3], seq, value, run[5] + 1) if run and value > run[4] else (0, seq, value, seq, value, 1)
        best = run if best is None or run[5] > best[5] else best
    return best[5], best[1], best[3], best[4] - best[2]

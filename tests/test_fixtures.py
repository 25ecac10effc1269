"""Small hand-built cases with known answers: one probe's rising series, and out-of-order,
repeated-time input with values that rise and fall."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tidemark.operators import clocks, rolling, rows
from tidemark.operators.timers import timer_average
from tidemark.operators.windows import session_aggregate, window_aggregate
from tidemark.plans import purchases

# One probe's ten readings, one per second from time 0; the known answers below belong to these values.
PROBE = [(i + 1, i, "sensor1", float(v)) for i, v in enumerate([1, 4, 7, 9, 11, 14, 17, 20, 23, 27])]
# One key with disorder, a repeated time and values that rise and fall.
DISORDER = [(1, 2, "k", 5.0), (2, 1, "k", -1.5), (3, 3, "k", 8.0), (4, 2, "k", 2.0),
            (5, 7, "k", 4.0), (6, 6, "k", 9.0), (7, 4, "k", 3.0)]
SCHEMA = "seq long, ts long, sensor_id string, temperature double"


@pytest.fixture
def probe(spark):
    return spark.createDataFrame(PROBE, SCHEMA)


@pytest.fixture
def disorder(spark):
    return spark.createDataFrame(DISORDER, SCHEMA)


def _pairs(df, *cols):
    return [tuple(r) for r in df.orderBy("seq").select(*cols).collect()]


def test_rolling_carry(probe):
    out = rolling.rolling(probe, "sensor_id", "temperature", ["sum", "min", "max"], carry="last")
    got = _pairs(out, "ts", "running_sum")
    assert got[:3] == [(0, 1.0), (1, 5.0), (2, 12.0)] and got[-1] == (9, 133.0)
    assert {r[1] for r in _pairs(out, "ts", "running_min")} == {1.0}
    first = rolling.rolling(probe, "sensor_id", "temperature", ["sum", "max"], carry="first")
    assert {r[0] for r in _pairs(first, "ts")} == {0}
    assert _pairs(first, "running_max")[-1] == (27.0,)


def test_rolling_follows_seq_not_time(disorder):
    out = rolling.rolling(disorder, "sensor_id", "temperature", ["sum"])
    assert [r[0] for r in _pairs(out, "running_sum")] == [5, 3.5, 11.5, 13.5, 17.5, 26.5, 29.5]


def test_count_windows(probe, disorder):
    trig = rolling.count_trigger(probe, "sensor_id", "temperature", 3).orderBy("k").collect()
    assert [(r["ts"], r["total"]) for r in trig] == [(0, 12.0), (0, 46.0), (0, 106.0)]
    tumb = rolling.count_window(probe, "sensor_id", "temperature", 3).orderBy("run").collect()
    assert [(r["ts"], r["total"]) for r in tumb] == [(0, 12.0), (3, 34.0), (6, 60.0)]
    tumb2 = rolling.count_window(disorder, "sensor_id", "temperature", 3).orderBy("run").collect()
    assert [(r["ts"], r["total"]) for r in tumb2] == [(2, 11.5), (2, 15.0)]


def test_event_windows(probe, disorder):
    mins = window_aggregate(probe, ["sensor_id"], F.timestamp_seconds("ts"), "3 seconds",
                            {"m": ("min", "temperature")}, carry="first").orderBy("window_start").collect()
    assert [(r["ts"], r["m"]) for r in mins] == [(0, 1.0), (3, 9.0), (6, 17.0), (9, 27.0)]
    avgs = window_aggregate(probe, ["sensor_id"], F.timestamp_seconds("ts"), "3 seconds",
                            {"a": ("avg", "temperature")}, carry=None).orderBy("window_start").collect()
    assert [r["a"] for r in avgs] == pytest.approx([4, 11.333333333333334, 20, 27])
    carried = window_aggregate(disorder, ["sensor_id"], F.timestamp_seconds("ts"), "3 seconds",
                               {"m": ("min", "temperature")}, carry="first").orderBy("window_start").collect()
    assert [(r["ts"], r["m"]) for r in carried] == [(2, -1.5), (3, 3.0), (7, 4.0)]


def test_late_rule(disorder):
    kept = {r["seq"] for r in clocks.drop_late(disorder, 3, 0).collect()}
    assert kept == {1, 2, 3, 5, 6}
    kept1 = {r["seq"] for r in clocks.drop_late(disorder, 3, 1).collect()}
    assert kept1 == {1, 2, 3, 4, 5, 6}
    late = clocks.late_report(disorder, 3, 0).orderBy("seq").collect()
    assert [(r["seq"], r["prior_max_ts"], r["behind_s"]) for r in late] == [(4, 3, 1), (7, 7, 3)]


def test_watermark_trace(disorder):
    trace = _pairs(clocks.watermark_trace(disorder, delay_s=1), "max_ts", "watermark_ms")
    assert [r[0] for r in trace] == [2, 2, 3, 3, 7, 7, 7]
    assert trace[0][1] == 2 * 1000 - 1000 - 1


def test_timer_means(probe, disorder):
    end = timer_average(probe, horizon="end_of_input").collect()
    assert {round(r["avg_temperature"], 9) for r in end} == {13.3}
    timer = timer_average(probe, horizon="timer").orderBy("ts").collect()
    assert [r["avg_temperature"] for r in timer][:4] == pytest.approx([5.25, 6.4, 7.666666666666667, 9])
    assert len(timer_average(disorder, horizon="timer").collect()) == 6


def test_expand_and_filter(probe):
    out = rows.expand_converted(probe, "temperature", 9, 12, 32, keep=["seq", "ts", "sensor_id"])
    first = out.where("seq = 1").orderBy("copy").collect()
    assert [(r["copy"], r["value"]) for r in first] == [(0, 1.0), (1, 32.75)]
    assert rows.filter_equals(probe, "sensor_id", "sensor1").count() == 10
    assert rows.filter_equals(probe, "sensor_id", "Sensor1").count() == 0


def test_tokens(spark):
    df = spark.createDataFrame([(1, ""), (2, "  "), (3, " a  b  "), (4, "a\tb c")], "seq long, line string")
    got = {}
    for r in rows.tokenize(df, keep=["seq"]).collect():
        got.setdefault(r["seq"], []).append((r["pos"], r["word"]))
    assert got == {1: [(0, "")], 3: [(0, ""), (1, "a"), (2, ""), (3, "b")], 4: [(0, "a\tb"), (1, "c")]}


def test_purchase_sessions(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 2, 8, 0, 0, tzinfo=dt.timezone.utc)

    def scans(key, offsets):
        return [(key, 1, 1, t0 + dt.timedelta(seconds=o)) for o in offsets]

    data = (scans(1, range(9)) + scans(2, range(10)) + scans(3, list(range(6)) + [16 + i for i in range(6)])
            + scans(4, list(range(5)) + [14 + i for i in range(5)]))
    df = spark.createDataFrame(data, "ts_ms long, product_id int, customer_id int, arrival_time timestamp")
    counts = sorted((r["ts_ms"], r["quantity"]) for r in purchases.unit_sessions(df).collect())
    assert counts == [(1, 9), (2, 10), (3, 6), (3, 6), (4, 10)]
    alerts = sorted(r["ts_ms"] for r in purchases.bulk_alerts(df).collect())
    assert alerts == [2, 4]


def test_session_gap_is_inclusive(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 2, 8, 0, 0, tzinfo=dt.timezone.utc)
    data = [(1, i, 1, float(v), t0 + dt.timedelta(seconds=s))
            for i, (s, v) in enumerate([(0, 50), (1, 55), (5, 60), (7, 5), (9.5, math.nan)])]
    df = spark.createDataFrame(data, "car_id long, seq long, ts long, value double, arrival_time timestamp")
    out = session_aggregate(df, ["car_id"], F.col("arrival_time"), "2 seconds",
                            {"s": ("sum", "value")}).orderBy("session_start").collect()
    assert [r["s"] for r in out][:2] == [105.0, 65.0]
    assert math.isnan(out[2]["s"])


def test_sessions_do_not_depend_on_where_time_is_cut(spark):
    import datetime as dt
    import random

    rng, t, rows = random.Random(3), 0, []
    t0 = dt.datetime(2026, 3, 2, 8, 0, 0, tzinfo=dt.timezone.utc)
    for seq in range(400):  # many gaps are exactly 2 s long
        t += rng.choice([250, 500, 1000, 2000, 2000, 2001, 9000])
        rows.append((rng.choice([7, 7, 7, 8, None]), seq, seq, float(seq), t0 + dt.timedelta(milliseconds=t)))
    expected, last = {}, {}
    for car, seq, ts, value, at in rows:
        if car not in last or at - last[car][1] > dt.timedelta(seconds=2):
            last[car] = [(car, at), at]
            expected[last[car][0]] = [ts, 0.0, 0]
        last[car][1] = at
        found = expected[last[car][0]]
        found[1:] = found[1] + value, found[2] + 1
    expected = {(car, at): (first, total, total / n) for (car, at), (first, total, n) in expected.items()}
    df = spark.createDataFrame(rows, "car_id long, seq long, ts long, value double, arrival_time timestamp")
    for cut_s in (1, 5, 10_000):
        out = session_aggregate(df, ["car_id"], F.col("arrival_time"), "2 seconds",
                                {"total": ("sum", "value"), "mean": ("avg", "value")}, cut_s=cut_s)
        got = {(r["car_id"], r["session_start"].astimezone(dt.timezone.utc)): (r["ts"], r["total"], r["mean"])
               for r in out.collect()}
        assert got == expected


def test_key_forms(spark):
    from tidemark.operators.keys import count_by_key, site_of, with_key

    df = spark.createDataFrame([(1, "hq/a", 2.0), (2, "hq/b", 3.0), (3, "HQ/a", 1.0), (4, "lab", 5.0)],
                               "seq long, sensor_id string, temperature double")
    _, names = with_key(df, 1)
    assert names == ["sensor_id"]
    _, names = with_key(df, ["sensor_id", 0])
    assert names == ["sensor_id", "seq"]
    sites = {r["key"]: r["n"] for r in count_by_key(df, site_of("sensor_id")).collect()}
    assert sites == {"hq": 2, "HQ": 1, "lab": 1}


@pytest.mark.parametrize("block_rows", [1, 2, 5, 1 << 20])
def test_sliding_count_window_across_blocks(spark, block_rows):
    import random

    rng = random.Random(block_rows)
    seqs = sorted(rng.sample(range(1000), 120))
    data = [(s, s // 10, 7, None if s % 13 == 0 else float(s % 17)) for s in seqs]
    df = spark.createDataFrame(data, "seq long, ts long, car_id long, value double")
    out = {r["seq"]: (r["ts"], r["value_sum"]) for r in
           rolling.sliding_count_all(df, "value", 3, block_rows=block_rows).collect()}
    for i, (s, _, _, _) in enumerate(data):
        window = data[max(0, i - 2):i + 1]
        values = [v for *_, v in window if v is not None]
        assert out[s] == (window[0][1], sum(values) if values else None), s

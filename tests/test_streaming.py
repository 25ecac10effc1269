"""Streams over several micro-batches, with a restart from the checkpoint, equal the batch results."""

from __future__ import annotations

import datetime as dt
import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tidemark.operators import rolling as batch_rolling
from tidemark.operators.ingest import SENSOR_LINE, parse_lines
from tidemark.plans import streams
from tidemark.plans.cars import session_arrival_sum
from tidemark.plans.sensors import sliding_arrival_avg
from tidemark.sources.tables import FEED_SCHEMAS
from tidemark.streaming import arrivals, batches, carried, event_time
from tidemark.streaming.sources import read_landing

T0 = dt.datetime(2026, 3, 2, 8, 0, 0, tzinfo=dt.timezone.utc)


def _sensor_rows(n=90, seed=11):
    rng = random.Random(seed)
    rows, seq = [], 100
    for i in range(n):
        seq += rng.randint(1, 5)
        roll = rng.random()
        temp = None if roll < 0.08 else math.nan if roll < 0.1 else round(rng.uniform(-5, 30), 2)
        rows.append({"seq": seq, "arrival_time": T0 + dt.timedelta(seconds=i * 0.7),
                     "ts": 1772438400 + i // 2, "sensor_id": rng.choice(["p1", "p2", "p3", "P1"]),
                     "temperature": temp})
    return rows


def _car_rows(n=80, seed=5):
    rng = random.Random(seed)
    rows, t = [], 0.0
    for i in range(n):
        t += rng.choice([0.5, 1.0, 2.0, 2.0, 3.5])
        roll = rng.random()
        value = None if roll < 0.1 else math.nan if roll < 0.12 else round(rng.uniform(0, 120), 1)
        rows.append({"seq": 10 + 3 * i, "arrival_time": T0 + dt.timedelta(seconds=t),
                     "ts": 1772438400 + int(t), "car_id": rng.choice([7, 8, 9]), "value": value})
    return rows


def _arrow_schema(name):
    types = {"seq": pa.int64(), "arrival_time": pa.timestamp("us", tz="UTC"), "ts": pa.int64(),
             "sensor_id": pa.string(), "temperature": pa.float64(), "car_id": pa.int64(), "value": pa.float64(),
             "line": pa.string()}
    return pa.schema([(f.name, types[f.name]) for f in FEED_SCHEMAS[name].fields])


def _land(folder, name, rows, files):
    """Write rows, in order, as ``files`` Parquet files; returns the file paths.

    Each file gets a later modification time than the one before, as files
    that arrive one after another do; the stream source reads them in that order.
    """
    import os
    import time

    folder.mkdir(parents=True, exist_ok=True)
    size = math.ceil(len(rows) / files)
    paths = []
    first = time.time() - 3600
    for i in range(files):
        chunk = rows[i * size:(i + 1) * size]
        table = pa.Table.from_pylist(chunk, schema=_arrow_schema(name))
        path = folder / f"{name}-{i:03d}.parquet"
        pq.write_table(table, path)
        os.utime(path, (first + 10 * i, first + 10 * i))
        paths.append(path)
    return paths


def _hide(paths):
    """Give files names that Spark passes over, so a first run sees only part of the feed."""
    hidden = []
    for p in paths:
        target = p.with_name(f"_{p.name}")
        p.rename(target)
        hidden.append((target, p))
    return hidden


def _reveal(hidden):
    for target, original in hidden:
        target.rename(original)


def _as_map(df, key, *cols):
    return {r[key]: tuple(r[c] for c in cols) for r in df.collect()}


def _equal(a, b):
    def same(x, y):
        if isinstance(x, float) and isinstance(y, float) and math.isnan(x):
            return math.isnan(y)
        return x == y or (isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-9))
    return a.keys() == b.keys() and all(all(same(x, y) for x, y in zip(a[k], b[k])) for k in a)


@pytest.fixture
def sensor_feed(tmp_path):
    rows = _sensor_rows()
    paths = _land(tmp_path / "landing", "sensor_readings", rows, 5)
    return rows, tmp_path / "landing", paths


def test_sliding_all_stream_across_batches(spark, tmp_path):
    rows = _car_rows()
    landing = tmp_path / "cars"
    paths = _land(landing, "car_readings", rows, 6)
    hidden = _hide(paths[3:])
    stream = read_landing(spark, str(landing), FEED_SCHEMAS["car_readings"], max_files_per_trigger=1)
    out, saved, ckpt = str(tmp_path / "out"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    batches.sliding_all_stream(stream, "value", out, saved, ckpt).awaitTermination()
    _reveal(hidden)
    stream = read_landing(spark, str(landing), FEED_SCHEMAS["car_readings"], max_files_per_trigger=1)
    batches.sliding_all_stream(stream, "value", out, saved, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    df = spark.createDataFrame(rows, FEED_SCHEMAS["car_readings"])
    exp = batch_rolling.sliding_count_all(df, "value", 3)
    assert got.count() == len(rows)
    assert _equal(_as_map(got, "seq", "ts", "car_id", "value_sum"), _as_map(exp, "seq", "ts", "car_id", "value_sum"))


def _step_back(rows, seed):
    """The rows with some arrivals an hour or a few seconds earlier, in the same order of delivery."""
    rng = random.Random(seed)
    back = lambda: dt.timedelta(seconds=rng.choice([0, 0, 0, 2.5, 11, 3600]))
    return [r | {"arrival_time": r["arrival_time"] - back()} for r in rows]


@pytest.mark.parametrize("files", [1, 3, 7])
def test_arrival_windows_lose_no_row(spark, tmp_path, files):
    # Files arrive in three runs of one job; every run returns what the batch query finds in the files so far.
    cars = _land(tmp_path / "in" / "car_readings.parquet", "car_readings", _step_back(_car_rows(200), files), files)
    probes = _land(tmp_path / "in" / "sensor_readings.parquet", "sensor_readings", _step_back(_sensor_rows(), files), files)
    cut = [math.ceil(files / 3), math.ceil(2 * files / 3)]
    later = [_hide(cars[cut[0]:cut[1]] + probes[cut[0]:cut[1]]), _hide(cars[cut[1]:] + probes[cut[1]:])]
    folder = str(tmp_path / "in")
    for hidden in ([], *later):
        _reveal(hidden)
        for stream, batch in ((streams.stream_session_arrival_sum, session_arrival_sum),
                              (streams.stream_sliding_arrival_avg, sliding_arrival_avg)):
            found, expected = stream(spark, folder, job=str(tmp_path / stream.__name__)), batch(spark, folder)
            columns = [F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in expected.dtypes]
            assert found.columns == expected.columns and found.count() == expected.count() > 0
            assert found.select(columns).exceptAll(expected.select(columns)).count() == 0


@pytest.mark.parametrize("size, slide", [("3 seconds", "1 second"), ("5 seconds", "2 seconds"), ("1 day", None)])
def test_arrival_windows_are_grouped_by_their_start_alone(spark, size, slide):
    # Arrivals around the start of a stretch, before 1970 and on a day of 23 hours; repeated seqs with other times; null and NaN.
    rows = [(seq, None if at is None else round(at * 1_000_000), ts, probe, value) for seq, at, ts, probe, value in [
        (1, 598.0, 1, "a", 1.0), (2, 599.999999, 9, "a", None), (2, 599.5, 7, "a", 4.0), (2, 600.0, 8, "a", 8.0), (3, 601.5, None, "a", 2.0),
        (1, 1774746000.0, 5, None, None), (4, 1774749600.0, 6, None, math.nan), (5, -0.5, 4, "b", 3.0), (7, None, 2, "b", 1.0)]]
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        df = spark.createDataFrame(rows, "seq long, at long, ts long, sensor_id string, value double") \
            .withColumn("arrival_time", F.timestamp_micros("at"))
        windows = arrivals.Windows(["sensor_id"], {"mean": ("avg", "value"), "n": ("rows", None)}, size=size, slide=slide, carry="last")
        pieces = windows.pieces(df)
        plain = df.groupBy("sensor_id", F.window("arrival_time", size, slide).alias("w")).agg(
            F.max(F.struct("seq", "ts")).alias("last"), F.avg("value").alias("mean"), F.count(F.lit(1)).alias("n")).select(
            "sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "last.ts", "mean", "n")
        times = [F.unix_micros("window_start").alias("start"), F.unix_micros("window_end").alias("end"), "sensor_id", "ts", "mean", "n"]
        assert sorted(map(str, windows.results(pieces).select(times).collect())) == sorted(map(str, plain.select(times).collect()))
        plan = pieces._jdf.queryExecution().executedPlan().toString().splitlines()
        assert not any("window#" in line for line in plan if "Sort [" in line or "Exchange" in line)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_open_windows_can_be_left_out(spark, tmp_path):
    at = lambda seconds: T0 + dt.timedelta(seconds=seconds)
    rows = [{"seq": i, "arrival_time": at(t), "ts": i, "car_id": 7, "value": 1.0} for i, t in enumerate([0, 1, 3, 9, 9.5])]
    _land(tmp_path / "car_readings.parquet", "car_readings", rows, 2)
    job = str(tmp_path / "job")
    assert [r.value_sum for r in streams.stream_session_arrival_sum(spark, str(tmp_path), job, close=False).collect()] == [3.0]
    assert streams.stream_session_arrival_sum(spark, str(tmp_path), job).count() == 2


def test_a_repeated_batch_counts_once(spark, tmp_path, monkeypatch):
    rows = _car_rows(30)
    paths = _land(tmp_path / "car_readings.parquet", "car_readings", rows, 2)
    hidden, job = _hide(paths[1:]), str(tmp_path / "job")
    streams.stream_session_arrival_sum(spark, str(tmp_path), job)
    _reveal(hidden)
    with monkeypatch.context() as broken:  # the second batch fails after its windows are written
        broken.setattr(arrivals, "save_state", lambda *_: 1 / 0)
        with pytest.raises(StreamingQueryException):
            streams.stream_session_arrival_sum(spark, str(tmp_path), job)
    found = streams.stream_session_arrival_sum(spark, str(tmp_path), job)
    assert found.exceptAll(session_arrival_sum(spark, str(tmp_path))).count() == 0


def test_ingest_stream_exactly_once(spark, tmp_path):
    # Made-up landing lines, some damaged on purpose.
    raw = ["1,a,2", "bad", "2,b,NaN", "3,c,", "4,d,1.5,x", "", "5,e,7"] * 4
    rows = [{"seq": i, "arrival_time": T0 + dt.timedelta(seconds=i), "line": line} for i, line in enumerate(raw)]
    landing = tmp_path / "lines"
    paths = _land(landing, "sensor_lines", rows, 4)
    typed, quarantine, ckpt = str(tmp_path / "typed"), str(tmp_path / "bad"), str(tmp_path / "ckpt")
    hidden = _hide(paths[1:])
    src = read_landing(spark, str(landing), FEED_SCHEMAS["sensor_lines"], max_files_per_trigger=1)
    batches.ingest_stream(src, SENSOR_LINE, typed, quarantine, ckpt).awaitTermination()
    _reveal(hidden)
    src = read_landing(spark, str(landing), FEED_SCHEMAS["sensor_lines"], max_files_per_trigger=1)
    batches.ingest_stream(src, SENSOR_LINE, typed, quarantine, ckpt).awaitTermination()
    good = [r["seq"] for r in spark.read.parquet(typed).collect()]
    bad = [r["seq"] for r in spark.read.parquet(quarantine).collect()]
    assert sorted(good + bad) == list(range(len(raw)))
    exp = parse_lines(spark.createDataFrame(rows, FEED_SCHEMAS["sensor_lines"]), SENSOR_LINE)
    assert sorted(good) == sorted(r["seq"] for r in exp.good.collect())


def test_word_count_over_arriving_text_files(spark, tmp_path):
    import os

    from tidemark.plans.streams import run_text_word_count

    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "one.txt").write_text("a b a\n\n  \n")
    os.utime(landing / "one.txt", (1772438400, 1772438400))
    root = str(tmp_path / "job")
    run_text_word_count(spark, str(landing), root)
    (landing / "two.txt").write_text("b  c\n")
    os.utime(landing / "two.txt", (1772438407, 1772438407))
    out = run_text_word_count(spark, str(landing), root, close=True)
    got = sorted((r["word"], r["window_start"].timestamp(), r["count"]) for r in out.collect())
    first, second = 1772438400.0, 1772438405.0
    assert got == [("", first, 1), ("", second, 1), ("a", first, 2), ("b", first, 1), ("b", second, 1),
                   ("c", second, 1)]


def test_fan_out_stream(spark, tmp_path, sensor_feed):
    rows, landing, _ = sensor_feed
    stream = read_landing(spark, str(landing), FEED_SCHEMAS["sensor_readings"], max_files_per_trigger=2)
    targets = {"ids": (["seq", "sensor_id"], str(tmp_path / "ids")), "temps": (["seq", "temperature"],
                                                                              str(tmp_path / "temps"))}
    batches.fan_out_stream(stream, targets, str(tmp_path / "ckpt")).awaitTermination()
    ids = spark.read.text(str(tmp_path / "ids")).count()
    temps = spark.read.text(str(tmp_path / "temps")).count()
    assert ids == temps == len(rows)


def _carried(spark, tmp_path, landing, paths, start):
    from tidemark.streaming import carried

    out, saved, ckpt = str(tmp_path / "out"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    hidden = _hide(paths[2:])
    for _ in range(2):
        stream = read_landing(spark, str(landing), FEED_SCHEMAS["sensor_readings"], max_files_per_trigger=1)
        start(carried, stream, out, saved, ckpt).awaitTermination()
        _reveal(hidden)
        hidden = []
    return spark.read.parquet(out).drop("batch_id")


def test_carried_rolling_sum_with_hot_key_split(spark, tmp_path, sensor_feed):
    rows, landing, paths = sensor_feed
    out = _carried(spark, tmp_path, landing, paths,
                   lambda c, s, o, st, ck: c.rolling_sum_batches(s, o, st, ck, block_rows=4))
    df = spark.createDataFrame(rows, FEED_SCHEMAS["sensor_readings"])
    exp = batch_rolling.rolling(df, "sensor_id", "temperature", ["sum"])
    assert out.count() == len(rows)
    assert _equal(_as_map(out, "seq", "ts", "running_sum"), _as_map(exp, "seq", "ts", "running_sum"))


def test_carried_count_trigger(spark, tmp_path, sensor_feed):
    rows, landing, paths = sensor_feed
    out = _carried(spark, tmp_path, landing, paths,
                   lambda c, s, o, st, ck: c.count_trigger_batches(s, o, st, ck, block_rows=4))
    df = spark.createDataFrame(rows, FEED_SCHEMAS["sensor_readings"])
    exp = batch_rolling.count_trigger(df, "sensor_id", "temperature", 3)
    key = F.concat_ws("#", "sensor_id", F.col("k").cast("string")).alias("id")
    assert _equal(_as_map(out.select(key, "ts", "total"), "id", "ts", "total"),
                  _as_map(exp.select(key, "ts", "total"), "id", "ts", "total"))


def test_carried_count_window(spark, tmp_path, sensor_feed):
    rows, landing, paths = sensor_feed
    out = _carried(spark, tmp_path, landing, paths,
                   lambda c, s, o, st, ck: c.count_window_batches(s, o, st, ck, block_rows=4))
    df = spark.createDataFrame(rows, FEED_SCHEMAS["sensor_readings"])
    exp = batch_rolling.count_window(df, "sensor_id", "temperature", 3)
    key = F.concat_ws("#", "sensor_id", F.col("run").cast("string")).alias("id")
    assert _equal(_as_map(out.select(key, "ts", "total"), "id", "ts", "total"),
                  _as_map(exp.select(key, "ts", "total"), "id", "ts", "total"))


def test_count_window_reads_a_batch_once_for_output_and_state(spark, tmp_path, monkeypatch):
    # A null probe, null temperatures and a reading that comes in a later file than one after it.
    rows = [{"seq": seq, "arrival_time": T0, "ts": seq, "sensor_id": probe, "temperature": value} for seq, probe, value in [
        (1, "p", 1.0), (2, None, 2.0), (5, "q", None), (6, "q", None), (7, None, 4.0), (8, None, 8.0), (3, "q", None),
        (4, "q", 16.0), (9, "q", math.nan), (10, "q", 1.0)]]
    _land(tmp_path / "in", "sensor_readings", rows, 2)
    passes, step = spark.sparkContext.accumulator(0), carried.count_window_step

    @F.udf("double")
    def counted(value):
        passes.add(1)
        return value

    monkeypatch.setattr(carried, "count_window_step", lambda batch, *rest, **named: step(
        batch.withColumn("temperature", counted("temperature")), *rest, **named))
    stream = read_landing(spark, str(tmp_path / "in"), FEED_SCHEMAS["sensor_readings"], max_files_per_trigger=1)
    carried.count_window_batches(stream, *(str(tmp_path / name) for name in ("out", "state", "checkpoint"))).awaitTermination()
    found = spark.read.parquet(str(tmp_path / "out")).select("sensor_id", "run", "ts", "total").collect()
    assert sorted(map(str, map(tuple, found))) == ["('q', 1, 3, 16.0)", "('q', 2, 6, nan)", "(None, 1, 2, 14.0)"]
    assert passes.value == len(rows)


def _late_rows(n=140, seed=21):
    """Readings whose times step back by up to 12 seconds."""
    rng = random.Random(seed)
    rows = _sensor_rows(n, seed)
    for i, r in enumerate(rows):
        r["ts"] = 1772438400 + i // 2 - rng.choice([0, 0, 0, 1, 2, 4, 12])
    return rows


def _run_in_files(spark, folder, rows, files, start):
    """Runs a job over ``rows`` in one micro-batch per file, stopped and started again half-way."""
    paths = _land(folder / "landing", "sensor_readings", rows, files)
    hidden = _hide(paths[files // 2:]) if files > 1 else []
    for _ in range(2 if hidden else 1):
        start(read_landing(spark, str(folder / "landing"), FEED_SCHEMAS["sensor_readings"], max_files_per_trigger=1),
              str(folder / "job")).awaitTermination()
        _reveal(hidden)
        hidden = []
    return str(folder / "job")


@pytest.mark.parametrize("files", [1, 3, 7])
def test_event_windows_do_not_depend_on_the_batches(spark, tmp_path, files):
    rows = _late_rows()
    job = _run_in_files(spark, tmp_path, rows, files, event_time.window_minimums)
    late, windows, clock = set(), {}, None
    for r in rows:
        start = r["ts"] // 3 * 3
        if clock is not None and start + 3 <= clock:
            late.add((r["seq"], clock - r["ts"]))
        else:
            windows.setdefault((r["sensor_id"], start), []).append(r)
        clock = max(clock or 0, r["ts"])
    assert {(r["seq"], r["behind_s"]) for r in event_time.late_rows(spark, job).collect()} == late and late
    got = {(r["sensor_id"], int(r["window_start"].timestamp())): (r["ts"], r["min_temperature"])
           for r in event_time.window_results(spark, job).select(
               "sensor_id", "window_start", "ts", "min_temperature").collect()}

    def least(group):  # null is passed over, and NaN ranks above every number
        known = [r["temperature"] for r in group if r["temperature"] is not None]
        return min(known, key=lambda v: (math.isnan(v), v), default=None)

    assert _equal(got, {k: (g[0]["ts"], least(g)) for k, g in windows.items()})


@pytest.mark.parametrize("files", [1, 3, 7])
def test_timers_fire_at_the_same_rows_in_any_batches(spark, tmp_path, files):
    rows = _late_rows(seed=9)
    job = _run_in_files(spark, tmp_path, rows, files, event_time.timer_means)
    fired, pending, known, clock = {}, set(), {}, None

    def mean(probe):
        return (sum(known[probe]) / len(known[probe]),) if known.get(probe) else (None,)

    for r in rows:
        if r["temperature"] is not None:
            known.setdefault(r["sensor_id"], []).append(r["temperature"])
        if clock is None or r["ts"] + 3 >= clock:
            pending.add((r["sensor_id"], r["ts"]))
        clock = max(clock or 0, r["ts"])
        due = {t for t in pending if t[1] + 3 < clock}
        fired |= {t: mean(t[0]) for t in due}
        pending -= due
    assert pending and len(fired) > len(pending)
    fired |= {t: mean(t[0]) for t in pending}
    got = event_time.timer_results(spark, job).collect()
    assert len(got) == len(fired)
    assert _equal({(r["sensor_id"], r["ts"]): (r["avg_temperature"],) for r in got}, fired)


def test_continuous_word_count_then_close(spark, tmp_path):
    import os
    import time

    from tidemark.plans.streams import run_text_word_count, start_text_word_count

    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "one.txt").write_text("x y x\n")
    os.utime(landing / "one.txt", (1772438400, 1772438400))
    root = str(tmp_path / "job")
    query = start_text_word_count(spark, str(landing), root, every="1 second")
    deadline = time.time() + 60
    while time.time() < deadline and (query.lastProgress is None or query.lastProgress["numInputRows"] == 0):
        time.sleep(0.5)
    query.processAllAvailable()
    query.stop()
    out = run_text_word_count(spark, str(landing), root, close=True)
    assert sorted((r["word"], r["count"]) for r in out.collect()) == [("x", 2), ("y", 1)]


def test_streams_read_a_table_stored_as_a_folder_or_a_file(spark, sf001, tmp_path):
    cars = spark.read.parquet(f"{sf001}/car_readings.parquet").where("seq % 7 = 0")
    cars.repartition(2).write.parquet(str(tmp_path / "parts" / "car_readings.parquet"))
    for folder in (str(tmp_path / "parts"), sf001):  # a folder of part files, and one file
        streamed = streams.stream_session_arrival_sum(spark, folder)
        batch = session_arrival_sum(spark, folder)
        assert streamed.count() == batch.count() > 0


STREAMS = [
    (streams.stream_rolling_sum_last, "sensor_readings"),
    (streams.stream_count_trigger_cumulative, "sensor_readings"),
    (streams.stream_count_window_tumbling, "sensor_readings"),
    (streams.stream_timer_cumulative_avg, "sensor_readings"),
    (streams.stream_tumbling_event_min, "sensor_readings"),
    (streams.stream_late_events_report, "sensor_readings"),
    (streams.stream_sliding_arrival_avg, "sensor_readings"),
    (streams.stream_session_arrival_sum, "car_readings"),
    (streams.stream_count_window_sliding_all, "car_readings"),
    (streams.stream_purchase_bulk_alert, "scans"),
    (streams.streaming_word_count_job, "text_lines"),
    (streams.stream_text_file_word_count, "text_files"),
    (streams.stream_ingest_sensor_lines, "sensor_lines"),
    (streams.stream_sensor_rolling_stats_job, "sensor_lines"),
    (streams.stream_tenth_unit_alert_job, "scan_lines"),
    (streams.stream_udaf_reduce, "sensor_readings"),
    (streams.stream_udaf_aggregate, "sensor_readings"),
    (streams.stream_udf_window_apply, "scans"),
    (streams.stream_fleet_state_job, "car_lines"),
    (streams.stream_silent_car_alert_job, "car_lines"),
]


@pytest.mark.parametrize("query,table", STREAMS, ids=[q.__name__ for q, _ in STREAMS])
def test_every_stream_goes_on_where_it_stopped(spark, data_root, tmp_path, query, table):
    whole = spark.read.schema(FEED_SCHEMAS[table]).parquet(f"{data_root}/sf0.001/{table}.parquet")
    order = {"scans": "arrival_time", "text_files": "modified_time"}.get(table, "seq")
    ordered = sorted(r[0] for r in whole.select(order).collect())
    middle = ordered[len(ordered) // 2]
    target = str(tmp_path / "in" / f"{table}.parquet")
    whole.where(F.col(order) <= middle).coalesce(1).write.parquet(target)
    query(spark, str(tmp_path / "in"), job=str(tmp_path / "job"))
    whole.where(F.col(order) > middle).coalesce(1).write.mode("append").parquet(target)
    resumed = query(spark, str(tmp_path / "in"), job=str(tmp_path / "job"))
    at_once = query(spark, f"{data_root}/sf0.001")
    assert resumed.count() == at_once.count() > 0
    columns = [F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in at_once.dtypes]
    assert resumed.select(columns).exceptAll(at_once.select(columns)).count() == 0

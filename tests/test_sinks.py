"""CSV line format, save modes, fan-out and the job runner."""

from __future__ import annotations

import datetime as dt

import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from tidemark.plans import jobs
from tidemark.sinks.files import csv_lines, fan_out, write_csv_lines, write_text
from tidemark.sources.text import read_lines, read_numbered_lines


def _lines(path):
    out = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_csv_line_format(spark):
    df = spark.createDataFrame([(1, "a b", 2.0), (2, "x,\"y", None), (3, " c", float("nan")), (4, "d", 1e7)],
                               "ts long, id string, v double")
    got = sorted(r[0] for r in csv_lines(df, ["ts", "id", "v"]).collect())
    assert got == ["1,a b,2.0", "2,x,\"y,", "3, c,NaN", "4,d,1.0E7"]


def test_modes(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", 1.5)], "ts long, id string, v double")
    target = str(tmp_path / "out")
    write_csv_lines(df, ["ts", "id", "v"], target, mode="errorifexists")
    with pytest.raises(AnalysisException):
        write_csv_lines(df, ["ts", "id", "v"], target, mode="errorifexists")
    write_csv_lines(df.selectExpr("2 as ts", "id", "v"), ["ts", "id", "v"], target, mode="overwrite")
    assert _lines(target) == ["2,a,1.5"]


def test_fan_out_writes_each_projection(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", 1.0, 0.5)], "ts long, id string, s double, m double")
    targets = {"sum": (["ts", "id", "s"], str(tmp_path / "x-sum"), "overwrite"),
               "min": (["ts", "id", "m"], str(tmp_path / "x-min"), "errorifexists")}
    fan_out(df, targets)
    assert _lines(str(tmp_path / "x-sum")) == ["1,a,1.0"]
    assert _lines(str(tmp_path / "x-min")) == ["1,a,0.5"]
    with pytest.raises(ValueError):
        fan_out(df, {"a": (["ts"], str(tmp_path / "same"), "overwrite"),
                     "b": (["id"], str(tmp_path / "same"), "overwrite")})


def test_text_copy_keeps_every_line(spark, tmp_path):
    lines = ["", "  ", "x,y", "x,y", "#" * 600]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    target = str(tmp_path / "copy")
    write_text(df, target)
    assert sorted(_lines(target)) == sorted(lines)


def test_read_lines_numbers_in_file_order(spark, tmp_path):
    folder = tmp_path / "text"
    folder.mkdir()
    (folder / "a.txt").write_text("\n".join(f"a{i}" for i in range(50)) + "\n")
    (folder / "b.txt").write_text("\n".join(f"b{i}" for i in range(30)) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        got = [r["line"] for r in read_lines(spark, str(folder)).orderBy("seq").collect()]
        seqs = sorted(r["seq"] for r in read_lines(spark, str(folder)).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [f"a{i}" for i in range(50)] + [f"b{i}" for i in range(30)]
    assert seqs == list(range(1, 81))


def test_job_runner_writes_outputs(spark, sf001, tmp_path):
    out = str(tmp_path / "jobs")
    result = jobs.run_job(spark, "sensor_rolling_stats_fanout_job", sf001, out)
    n = result.count()
    for suffix in ("-sum", "-min", "-max"):
        assert len(_lines(f"{out}/sensor_rolling_stats_fanout_job{suffix}")) == n
    with pytest.raises(AnalysisException):
        jobs.run_job(spark, "sensor_rolling_stats_fanout_job", sf001, out)
    quarantine = spark.read.parquet(f"{out}/sensor_rolling_stats_fanout_job-quarantine")
    total = spark.read.parquet(f"{sf001}/sensor_lines.parquet").count()
    assert quarantine.count() + n == total
    jobs.run_job(spark, "car_sliding_three_sum_job", sf001, out)
    assert spark.read.parquet(f"{out}/car_sliding_three_sum_job-parsed").count() == \
        len(_lines(f"{out}/car_sliding_three_sum_job"))


def test_job_on_raw_text_files(spark, tmp_path):
    # Made-up readings of two freezers, with one damaged line.
    raw = ["40,freezer-b,-18.5", "41,freezer-a,-20", "door open", "41,freezer-b,-17", "43,freezer-a,-21.5"]
    src = tmp_path / "raw"
    src.mkdir()
    (src / "night.txt").write_text("\n".join(raw))
    out = str(tmp_path / "out")
    jobs.run_job_on_text(spark, "sensor_rolling_sum_job", str(src), out)
    assert sorted(_lines(f"{out}/sensor_rolling_sum_job")) == sorted(
        ["40,freezer-b,-18.5", "41,freezer-a,-20.0", "41,freezer-b,-35.5", "43,freezer-a,-41.5"])
    bad = spark.read.parquet(f"{out}/sensor_rolling_sum_job-quarantine").collect()
    assert [(r["seq"], r["line"]) for r in bad] == [(3, "door open")]


def _files(folder):
    return {str(p): p.stat().st_mtime_ns for p in folder.rglob("*")}


@pytest.mark.parametrize("name", sorted(jobs.JOBS))
def test_each_job_writes_its_files_and_keeps_its_save_modes(spark, tmp_path, name):
    # Made-up lines: rows for every feed's format and one that none accepts.
    lines = spark.createDataFrame(
        [(i, dt.datetime(2026, 3, 2, 8, 0, i), f"{1772438400 + i // 2},{7 + i % 2},5") for i in range(30)]
        + [(30, dt.datetime(2026, 3, 2, 8, 0, 50), "broken")], "seq long, arrival_time timestamp, line string")
    job, out = jobs.JOBS[name], tmp_path / "out"
    result = jobs.run_job_on_lines(spark, name, lines, str(out))
    for suffix in job.outputs:
        assert len(_lines(str(out / (name + ("" if suffix == "out" else suffix))))) == result.count()
    assert [r["line"] for r in spark.read.parquet(f"{out}/{name}-quarantine").collect()] == ["broken"]
    assert job.tap == (out / f"{name}-parsed").exists()
    before = _files(out)
    if any(o.mode == "errorifexists" for o in job.outputs.values()):
        with pytest.raises(AnalysisException):
            jobs.run_job_on_lines(spark, name, lines, str(out))
        assert _files(out) == before
    else:
        assert jobs.run_job_on_lines(spark, name, lines, str(out)).count() == result.count()


@pytest.mark.parametrize("name", sorted(n for n, job in jobs.JOBS.items() if job.event_time))
def test_times_that_no_timestamp_can_hold_are_set_aside(spark, tmp_path, name):
    # Made-up lines; the second one has the largest 64-bit number as its time.
    lines = spark.createDataFrame(
        [(i, dt.datetime(2026, 3, 2, 8, 0, i), f"{ts},7,5") for i, ts in enumerate([1772438400, (1 << 63) - 1, 1772438404])],
        "seq long, arrival_time timestamp, line string")
    assert jobs.run_job_on_lines(spark, name, lines, str(tmp_path)).count() == 2
    assert [r["seq"] for r in spark.read.parquet(f"{tmp_path}/{name}-impossible-times").collect()] == [1]


def test_restated_means_replace_the_published_ones(spark, tmp_path):
    # Made-up lines: the third reading comes after its window has closed, and one line is damaged.
    raw = ["1772438400,a,10", "1772438410,a,20", "1772438401,a,30", "broken"]
    lines = spark.createDataFrame([(i, dt.datetime(2026, 3, 2, 8, 0, i), line) for i, line in enumerate(raw)],
                                  "seq long, arrival_time timestamp, line string")
    lines.write.parquet(str(tmp_path / "in" / "sensor_lines.parquet"))
    out = str(tmp_path / "out")
    changed = jobs.run_restatement(spark, str(tmp_path / "in"), out).collect()
    assert [(r["late_readings"], r["on_time_avg"], r["restated_avg"]) for r in changed] == [(1, 10.0, 20.0)]
    means = {name: sorted(r["avg_temperature"] for r in spark.read.parquet(f"{out}/{name}").collect())
             for name in ("on-time", "published")}
    assert means == {"on-time": [10.0, 20.0], "published": [20.0, 20.0]}
    assert spark.read.parquet(f"{out}/quarantine").count() == 1


def test_refused_fan_out_writes_nothing(spark, tmp_path):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    df.select(F.col("b").cast("string")).write.text(str(tmp_path / "x-max"))
    targets = {n: (["a"], str(tmp_path / f"x-{n}"), "errorifexists") for n in ("sum", "min", "max")}
    with pytest.raises(AnalysisException):
        fan_out(df, targets)
    assert [p.name for p in tmp_path.iterdir()] == ["x-max"]


def test_paced_arrival(spark):
    from tidemark.operators.clocks import with_arrival_time

    start = dt.datetime(2026, 3, 2, 8, 0, 0, tzinfo=dt.timezone.utc)
    df = with_arrival_time(spark.range(1, 4).withColumnRenamed("id", "seq"), "paced", start=start, step_ms=500)
    got = [r["arrival_time"].replace(tzinfo=None) for r in df.orderBy("seq").collect()]
    base = start.replace(tzinfo=None)
    assert got == [base, base + dt.timedelta(milliseconds=500), base + dt.timedelta(seconds=1)]


def test_command_line_lists_jobs(capsys):
    from tidemark.__main__ import main

    main(["list"])
    assert "sensor_rolling_sum_job" in capsys.readouterr().out


def test_a_release_is_seen_whole_or_not_at_all(spark, odd, tmp_path):
    from tidemark.plans.ingest import publish_feeds
    from tidemark.sinks.release import current_release, publish

    target = str(tmp_path / "feeds")
    sizes = sorted(map(tuple, publish_feeds(spark, odd, target).collect()))
    first = current_release(spark, target)

    def fail_midway(path):
        spark.range(3).write.parquet(f"{path}/sensor_lines")
        raise OSError("disk full")

    with pytest.raises(OSError):
        publish(spark, target, fail_midway)
    assert current_release(spark, target) == first
    assert sorted(map(tuple, publish_feeds(spark, odd, target).collect())) == sizes
    assert current_release(spark, target) != first


@pytest.mark.parametrize("split", ["128m", "7b"])
def test_line_numbers_do_not_depend_on_splits(spark, tmp_path, split):
    files = {"a.txt": b"one\r\ntwo\n\n  \nca\rf\xc3\xa9\r", "b.txt": b"", "c.txt": b"\r\n\r\nlast\r\n", "d.txt": b"x" * 40 + b"\ny"}
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    expected = [("a.txt", 1, "one"), ("a.txt", 2, "two"), ("a.txt", 3, ""), ("a.txt", 4, "  "), ("a.txt", 5, "ca\rf\xe9\r"),
                ("c.txt", 1, ""), ("c.txt", 2, ""), ("c.txt", 3, "last"), ("d.txt", 1, "x" * 40), ("d.txt", 2, "y")]
    sizes = {"spark.sql.files.maxPartitionBytes": split, "spark.sql.files.openCostInBytes": "1b"}
    before = {key: spark.conf.get(key) for key in sizes}
    try:
        for key, value in sizes.items():
            spark.conf.set(key, value)
        found = read_numbered_lines(spark, str(tmp_path)).orderBy("seq").collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert [(r.file.rsplit("/", 1)[1], r.line_no, r.line) for r in found] == expected
    assert [r.seq for r in found] == list(range(1, 11))


def test_closed_windows_scan_the_feed_once(spark, odd, monkeypatch):
    from tidemark.plans import sensors

    reads, read = [], sensors.readings
    monkeypatch.setattr(sensors, "readings", lambda *args: reads.append(args) or read(*args))
    plan = sensors.closed_windows_only(spark, odd)._jdf.queryExecution().toString()
    assert len(reads) == 1 and "sensor_readings" not in plan

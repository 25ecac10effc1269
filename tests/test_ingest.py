"""Strict line parsing: what is accepted, what is quarantined, and that nothing is lost."""

from __future__ import annotations

import math

from tidemark.operators.ingest import CAR_LINE, SCAN_LINE, SENSOR_LINE, parse_lines

# Lines made up for the test: good ones, and the kinds of damage a landing feed shows.
SENSOR_CASES = [
    ("1,a,2", (1, "a", 2.0)),
    ("1,a,2,extra", (1, "a", 2.0)),
    ("1772438401,hq/x,21,5", (1772438401, "hq/x", 21.0)),
    ("5,,1.5", (5, "", 1.5)),
    ("+7,b, 3.25\r", (7, "b", 3.25)),
    ("-3,c,NaN", (-3, "c", math.nan)),
    ("8,d,-Infinity", (8, "d", -math.inf)),
    ("9,e,1e3", (9, "e", 1000.0)),
    ("10,f,.5", (10, "f", 0.5)),
    ("11,g,2.", (11, "g", 2.0)),
    ("12, spaced id ,1", (12, " spaced id ", 1.0)),
    ("1,a", None),
    ("x,a,2", None),
    ("", None),
    ("   ", None),
    (" 1,a,2", None),
    ("1772438401.0,a,2", None),
    ("1,a,n/a", None),
    ("1,a,", None),
    ("99999999999999999999,a,1", None),
    ("ts,sensor_id,temperature", None),
    ("1,a,inf", None),
    ("1,a,0x10", None),
]


def _run(spark, fmt, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "seq long, line string")
    parsed = parse_lines(df, fmt, keep=("seq",))
    return ({r["seq"]: tuple(r)[1:] for r in parsed.good.collect()},
            {r["seq"]: r["line"] for r in parsed.bad.collect()})


def _same(a, b):
    return all((isinstance(x, float) and math.isnan(x) and math.isnan(y)) or x == y for x, y in zip(a, b))


def test_sensor_lines(spark):
    good, bad = _run(spark, SENSOR_LINE, [line for line, _ in SENSOR_CASES])
    assert len(good) + len(bad) == len(SENSOR_CASES)
    for i, (line, expected) in enumerate(SENSOR_CASES):
        if expected is None:
            assert i in bad and bad[i] == line, line
        else:
            assert i in good and _same(good[i], expected), (line, good.get(i))


def test_car_lines(spark):
    lines = ["1,100000,88.3", "1,CAR-100123,5", "2,7,-1.0", "3,7,", "4,7,1.5,x", "5 ,7,1"]
    good, bad = _run(spark, CAR_LINE, lines)
    assert good == {0: (1, 100000, 88.3), 2: (2, 7, -1.0), 4: (4, 7, 1.5)}
    assert set(bad) == {1, 3, 5}


def test_scan_lines(spark):
    lines = ["1772438403749,412345,114", "1,2,3\r", "1,4294967296,3", "1,2,0", "1,2", "1,2.0,3", "1,2,3,4"]
    good, bad = _run(spark, SCAN_LINE, lines)
    assert good == {0: (1772438403749, 412345, 114), 3: (1, 2, 0), 6: (1, 2, 3)}
    assert set(bad) == {1, 2, 4, 5}


def test_empty_input(spark):
    good, bad = _run(spark, SENSOR_LINE, [])
    assert good == {} and bad == {}

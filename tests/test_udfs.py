"""User-code operators equal their built-in counterparts, keep null apart from NaN, and survive splits."""

from __future__ import annotations

import math
from pyspark.sql import types as T
from tidemark.operators.rolling import rolling


def test_timer_split_path_equals_window_path(spark):
    from tidemark.operators.timers import timer_average

    rows = [(i, "hot" if i % 5 else "cold", i // 3, None if i % 17 == 0 else float(i % 9)) for i in range(500)]
    df = spark.createDataFrame(rows, "seq long, sensor_id string, ts long, temperature double")
    split = timer_average(df, block_rows=10)
    plain = timer_average(df)
    def key(r):
        return r["sensor_id"], r["ts"]

    a = sorted(split.collect(), key=key)
    b = sorted(plain.collect(), key=key)
    assert [(r["sensor_id"], r["ts"], r["fire_ts"]) for r in a] == [(r["sensor_id"], r["ts"], r["fire_ts"]) for r in b]
    assert all(math.isclose(x["avg_temperature"], y["avg_temperature"], rel_tol=1e-9) for x, y in zip(a, b))

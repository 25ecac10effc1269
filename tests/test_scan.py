"""The block-split running aggregate equals a plain sequential fold, for hot keys and unkeyed input."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators.scan import assign_blocks, running


def _rows(n=600, seed=7):
    rng = random.Random(seed)
    seqs = rng.sample(range(10, 50_000), n)
    rows = []
    for s in seqs:
        key = "hot" if rng.random() < 0.6 else rng.choice(["a", "b", "c", None])
        roll = rng.random()
        value = None if roll < 0.05 else math.nan if roll < 0.07 else round(rng.uniform(-50, 50), 2)
        rows.append((s, key, rng.randint(0, 100), value))
    return rows


def _fold(rows, keyed=True, exclusive=False):
    out = {}
    state = {}
    for seq, key, ts, v in sorted(rows):
        k = key if keyed else None
        st = state.setdefault(k, {"sum": None, "min": None, "max": None, "rows": 0, "first": ts})
        before = dict(st)
        if v is not None:
            st["sum"] = v if st["sum"] is None else st["sum"] + v
            st["min"] = v if st["min"] is None else (st["min"] if math.isnan(v) else
                                                     v if math.isnan(st["min"]) else min(st["min"], v))
            st["max"] = v if st["max"] is None else (v if math.isnan(v) else
                                                     st["max"] if math.isnan(st["max"]) else max(st["max"], v))
        st["rows"] += 1
        snap = before if exclusive else st
        out[seq] = (snap["sum"], snap["min"], snap["max"], snap["rows"],
                    st["first"] if not exclusive or before["rows"] else None)
    return out


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and (math.isnan(a) or math.isnan(b)):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


AGGS = {"s": ("sum", "v"), "lo": ("min", "v"), "hi": ("max", "v"), "n": ("rows", None), "f": ("first", "ts")}


@pytest.mark.parametrize("block_rows", [25, 1 << 20])
@pytest.mark.parametrize("keyed", [True, False])
def test_running_matches_fold(spark, block_rows, keyed):
    rows = _rows()
    df = spark.createDataFrame(rows, "seq long, key string, ts long, v double")
    out = running(df, ["key"] if keyed else [], "seq", AGGS, block_rows=block_rows)
    expected = _fold(rows, keyed)
    got = {r["seq"]: (r["s"], r["lo"], r["hi"], r["n"], r["f"]) for r in out.collect()}
    assert set(got) == set(expected)
    for seq, exp in expected.items():
        assert all(_close(g, e) for g, e in zip(got[seq], exp)), (seq, got[seq], exp)


def test_exclusive_prefix(spark):
    rows = _rows(300, seed=3)
    df = spark.createDataFrame(rows, "seq long, key string, ts long, v double")
    out = running(df, [], "seq", {"m": ("max", "ts"), "n": ("rows", None)}, exclusive=True, block_rows=16)
    ordered = sorted(rows)
    best = None
    for i, (seq, _, ts, _) in enumerate(ordered):
        r = out.where(f"seq = {seq}").first() if i % 37 == 0 else None
        if r is not None:
            assert r["m"] == best and r["n"] == i
        best = ts if best is None else max(best, ts)


def test_hot_key_is_split(spark):
    rows = [(i, "hot" if i % 4 else "cold", i, 1.0) for i in range(400)]
    df = spark.createDataFrame(rows, "seq long, key string, ts long, v double")
    plan = running(df, ["key"], "seq", {"s": ("sum", "v")}, block_rows=50)
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    assert "_blk" in text
    got = {r["seq"]: r["s"] for r in plan.collect()}
    assert got[399] == 300.0 and got[396] == 100.0


def test_null_hot_key(spark):
    rows = [(i, None if i % 3 else "k", i % 7, float(i % 5)) for i in range(300)]
    df = spark.createDataFrame(rows, "seq long, key string, ts long, v double")
    out = running(df, ["key"], "seq", {"s": ("sum", "v"), "f": ("first", "ts")}, block_rows=20)
    expected = _fold([(s, k, t, v) for s, k, t, v in rows])
    got = {r["seq"]: (r["s"], r["f"]) for r in out.collect()}
    assert got == {seq: (e[0], e[4]) for seq, e in expected.items()}


def test_first_copy_of_huge_copy_groups(spark):
    # Copy groups keyed by a double that may be null or NaN; one group holds most rows.
    rows = []
    for i in range(240):
        t = None if i % 3 == 0 else math.nan if i % 3 == 1 else 1.5
        rows.append((100 + i, 7, "p", t if i < 200 else 2.0 + i))
    df = spark.createDataFrame(rows, "seq long, ts long, sensor_id string, temperature double")
    out = running(df, ["ts", "sensor_id", "temperature"], "seq", {"first": ("first", "seq")},
                  block_rows=10)
    got = {r["seq"]: r["first"] for r in out.collect()}
    assert got[100] == 100 and got[199] == 100
    assert got[101] == 101 and got[197] == 101
    assert got[102] == 102 and got[198] == 102
    assert all(got[s] == s for s in range(300, 340))


@pytest.mark.parametrize("keyed", [True, False])
def test_empty_and_single_row(spark, keyed):
    schema = "seq long, key string, ts long, v double"
    empty = spark.createDataFrame([], schema)
    assert running(empty, ["key"] if keyed else [], "seq", AGGS).count() == 0
    one = spark.createDataFrame([(5, "k", 1, 2.5)], schema)
    row = running(one, ["key"] if keyed else [], "seq", AGGS, block_rows=1).first()
    assert (row["s"], row["lo"], row["hi"], row["n"], row["f"]) == (2.5, 2.5, 2.5, 1, 1)


@pytest.mark.parametrize("keyed", [True, False])
def test_no_block_is_crowded(spark, keyed):
    # A burst of neighbouring rows, rows far apart, one far-off value and many equally busy keys.
    places = [*range(1000, 1400), *range(5000, 90_000, 500), 10 ** 12]
    df = spark.createDataFrame([(p, f"k{k}") for p in places for k in range(3 if keyed else 1)], "seq long, key string")
    blocks = assign_blocks(df, ["key"] if keyed else [], "seq", block_rows=40)
    sizes = blocks.tagged.groupBy(*blocks.partition_cols).agg(
        F.count("*").alias("n"), F.min("seq").alias("lo"), F.max("seq").alias("hi")).collect()
    assert sum(r["n"] for r in sizes) == df.count() and max(r["n"] for r in sizes) <= 20
    for key in {r["key"] if keyed else None for r in sizes}:
        own = sorted((r["_blk"], r["lo"], r["hi"]) for r in sizes if not keyed or r["key"] == key)
        assert all(a[2] < b[1] for a, b in zip(own, own[1:]))

"""The reference-SQL rewrite to naive UTC timestamps."""

from __future__ import annotations

import duckdb

from tidemark.plans.sql_common import utc_naive


def test_rewrite_is_idempotent_and_complete():
    sql = "WITH f AS (SELECT * FROM scans) SELECT to_timestamp(floor(to_timestamp(1) IS NULL)::INT) FROM f"
    once = utc_naive(sql)
    assert utc_naive(once) == once
    assert "to_timestamp" not in once
    assert once.startswith("WITH scans AS (SELECT * REPLACE (arrival_time AT TIME ZONE 'UTC' AS arrival_time)")
    assert utc_naive("SELECT 1") == "SELECT 1"


def test_window_bounds_are_naive_utc():
    row = duckdb.connect().execute(utc_naive("SELECT to_timestamp(1772438400 + 3) AS t")).fetchone()
    assert row[0].isoformat() == "2026-03-02T08:00:03"

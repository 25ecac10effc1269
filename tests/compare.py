"""Row-set comparison of a Spark DataFrame with a DuckDB statement over the same Parquet folder."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["sensor_readings", "sensor_lines", "car_readings", "car_lines", "scans", "scan_lines",
          "text_lines", "text_files", "events"]
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("t", (v - _EPOCH) // dt.timedelta(microseconds=1))
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("o", v)


def _sort_key(row):
    out = []
    for kind, v in row:
        if v is None:
            out.append((0, ""))
        elif kind == "f":
            out.append((1, "nan" if math.isnan(v) else f"{v:.6g}"))
        else:
            out.append((2, str(v)))
    return out


def _same(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    (ka, va), (kb, vb) = a, b
    if va is None or vb is None:
        return va is None and vb is None
    if ka == "f" or kb == "f":
        fa, fb = float(va), float(vb)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    return va == vb


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def diff(spark_df, con, sql: str, max_report: int = 5) -> list[str]:
    """Differences between the two row multisets (empty when they match)."""
    problems = []
    names, expected = rows_of_duck(con, sql)
    if list(spark_df.columns) != names:
        problems.append(f"columns {spark_df.columns} != {names}")
    got = rows_of_spark(spark_df)
    if len(got) != len(expected):
        problems.append(f"row count {len(got)} != {len(expected)}")
        return problems
    got.sort(key=_sort_key)
    expected.sort(key=_sort_key)
    for g, e in zip(got, expected):
        if len(g) != len(e) or not all(_same(x, y) for x, y in zip(g, e)):
            problems.append(f"row {[v for _, v in g]} != {[v for _, v in e]}")
            if len(problems) >= max_report:
                break
    return problems

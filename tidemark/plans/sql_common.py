"""Shared rewriting for the reference SQL statements (DuckDB dialect).

The feed tables store arrival times as instants (``TIMESTAMPTZ`` in DuckDB),
while Spark returns ``TIMESTAMP`` values as naive UTC wall-clock times.
:func:`utc_naive` makes a statement return naive UTC timestamps too: it reads
each feed through a same-named CTE that converts ``arrival_time``, and builds
window bounds with ``make_timestamp`` instead of ``to_timestamp``.
"""

from __future__ import annotations

import re

TIMED_FEEDS = ["sensor_readings", "sensor_lines", "car_readings", "car_lines", "scans", "scan_lines",
               "text_lines"]
_CONVERTED = "REPLACE (arrival_time AT TIME ZONE 'UTC' AS arrival_time)"


def _naive_windows(sql: str) -> str:
    out, i = [], 0
    while True:
        j = sql.find("to_timestamp(", i)
        if j < 0:
            out.append(sql[i:])
            return "".join(out)
        depth, k = 1, j + len("to_timestamp(")
        while depth:
            depth += {"(": 1, ")": -1}.get(sql[k], 0)
            k += 1
        inner = sql[j + len("to_timestamp("):k - 1]
        out.append(sql[i:j] + f"make_timestamp(CAST({_naive_windows(inner)} AS BIGINT) * 1000000)")
        i = k


def utc_naive(sql: str) -> str:
    """``sql`` returning naive UTC timestamps; applying it twice changes nothing."""
    if _CONVERTED in sql:
        return sql
    sql = _naive_windows(sql)
    feeds = [t for t in TIMED_FEEDS if re.search(rf"\b{t}\b", sql)]
    ctes = ", ".join(f"{t} AS (SELECT * {_CONVERTED} FROM {t})" for t in feeds)
    if ctes:
        sql = f"WITH {ctes}, {sql[5:]}" if sql.startswith("WITH ") else f"WITH {ctes} {sql}"
    return sql


def naive_constants(namespace: dict) -> None:
    """Apply :func:`utc_naive` to every ``*_SQL`` constant of a module namespace."""
    for name in [n for n in namespace if n.endswith("_SQL")]:
        namespace[name] = utc_naive(namespace[name])
